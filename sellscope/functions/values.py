"""Value rules of the programme, as Spark column expressions.

The source spreadsheets are typed loosely, so every job applies the same rules:

* money is rounded to cents half-to-even on the binary value of the double
  (``rint(x * 100) / 100``), so 1.015 becomes 1.01 and 0.545 becomes 0.55;
  missing or non-finite amounts count as 0;
* integers are truncated toward zero, missing or unusable values count as 0;
* text keys are compared exactly; where a rule asks for trimming, white space
  (including tabs and no-break spaces) is removed at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The programme's business units. The store flag BPC enables both BW and PC.
BUSINESS_UNITS = ("HC", "FR", "BW", "PC")

# A decimal number with optional sign, point and exponent, after trimming.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Header normalisation: characters folded after upper-casing, and characters deleted.
HEADER_FOLDS = (("Á", "A"), ("É", "E"), ("Í", "I"), ("Ó", "O"), ("Ú", "U"), ("Ç", "C"), ("Ã", "A"))
HEADER_DELETES = ("(", ")")

_WS_EDGES = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def cents(c) -> Column:
    """Double amount rounded to cents half-to-even on its binary value, as decimal(18,2).

    Null, NaN and infinite amounts become 0.00. An amount too large for the type is an error,
    so that no sum silently misses it.
    """
    x = _col(c).cast("double")
    too_large = F.raise_error(F.concat(F.lit("amount out of range: "), x.cast("string"))).cast("decimal(18,2)")
    return F.when(_finite(x) & (F.abs(x) >= 1e16), too_large).otherwise(_cents_or_zero(x))


def _cents_or_zero(x: Column) -> Column:
    rounded = (F.rint(x * 100) / 100).try_cast("decimal(18,2)")
    return F.coalesce(F.when(_finite(x), rounded), F.lit(0).cast("decimal(18,2)"))


def int_or_zero(c) -> Column:
    """Value truncated toward zero as bigint; null, non-finite or overflow give 0.

    Whole numbers beyond the exact range of doubles keep every digit.
    """
    x = _col(c).try_cast("double")
    exact = F.when(F.abs(x) < float(1 << 53), x.try_cast("long")).otherwise(_col(c).try_cast("decimal(38,0)").try_cast("long"))
    return F.coalesce(F.when(_finite(x), exact), F.lit(0).cast("long"))


def strip_ws(c) -> Column:
    """Remove white space at both ends (tabs and no-break spaces too); null stays null."""
    return F.regexp_replace(_col(c), _WS_EDGES, "")


def lenient_int(c) -> Column:
    """Text cell parsed as a decimal number and truncated toward zero; otherwise 0.

    '3.9' -> 3, '-3.9' -> -3, ' 7 ' -> 7, '1e3' -> 1000; '1,5', 'abc', '1d', 'NaN',
    'inf', blank and null -> 0.
    """
    s = strip_ws(_col(c).cast("string"))
    return int_or_zero(F.when(s.rlike(NUMBER_PATTERN), s))


def lenient_money(c) -> Column:
    """Text cell parsed as a decimal number and rounded to cents; otherwise 0.00."""
    s = strip_ws(_col(c).cast("string"))
    x = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return _cents_or_zero(x)


def number_fault(c, whole: bool) -> Column:
    """Why a lenient cast changes a text cell: 'ILEGIVEL' if it is no finite number, 'CORTADO' if a ``whole``
    number loses a fraction; null if the cell is fine or blank."""
    s = strip_ws(_col(c))
    x = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    exact = s.try_cast("decimal(38,18)")  # sees fractions that a double of this size cannot hold
    cut = (x != F.rint(x)) | F.coalesce(exact != F.floor(exact), F.lit(False))
    fault = F.when(~F.coalesce(_finite(x), F.lit(False)), "ILEGIVEL")
    return F.when(s != "", fault.when(cut, "CORTADO") if whole else fault)


def pad_id(c, width: int = 14) -> Column:
    """Left-pad an all-digit id with zeros to ``width`` digits.

    Spreadsheets that typed an id as a number lose its leading zeros ('57000445' for
    '00000057000445'); padding aligns such ids with text ones. Ids that are not all
    digits, or already ``width`` long or longer, are returned unchanged (never cut).
    """
    x = _col(c)
    return F.when(x.rlike(r"^[0-9]+$") & (F.length(x) < width), F.lpad(x, width, "0")).otherwise(x)


def yes_no(condition: Column) -> Column:
    """'SIM' when the condition holds, else 'NAO' (null stays null)."""
    return F.when(condition, F.lit("SIM")).when(~condition, F.lit("NAO"))


def month_index(ano="ANO", mes="MES_NUM") -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return _col(ano) * 12 + _col(mes) - 1


def normalize_header(name: str) -> str:
    """Canonical column name of a raw spreadsheet header.

    In order: strip, upper-case, each space to '_', fold a few accented capitals,
    delete parentheses. Other characters are kept ('Mês' -> 'MÊS').
    """
    out = str(name).strip().upper().replace(" ", "_")
    for src, dst in HEADER_FOLDS:
        out = out.replace(src, dst)
    for ch in HEADER_DELETES:
        out = out.replace(ch, "")
    return out


def normalize_header_col(c) -> Column:
    """Column version of :func:`normalize_header`."""
    out = F.upper(strip_ws(_col(c)))
    out = F.replace(out, F.lit(" "), F.lit("_"))
    for src, dst in HEADER_FOLDS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    for ch in HEADER_DELETES:
        out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def normalize_columns(df):
    """Rename every column by :func:`normalize_header`; two columns may not end up equal."""
    names = [normalize_header(c) for c in df.columns]
    seen = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def _as_text(c: Column, data_type) -> Column:
    if data_type in ("double", "float"):
        whole = _finite(c) & (c == F.floor(c)) & (F.abs(c) < F.lit(1e18))
        return F.when(whole, c.cast("decimal(38,0)").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def cast_columns(df, spec: dict):
    """Cast columns by a {column: tag} map: 'str' (text), 'int' (lenient, truncated, 0 when
    unusable) or 'float' (lenient, cents, 0.00 when unusable).

    A column missing from ``df`` is reported with a warning and skipped; an unknown tag
    leaves its column unchanged. All casts are applied in one projection.
    """
    import warnings

    types = dict(df.dtypes)
    casts = {}
    for name, tag in spec.items():
        if name not in types:
            warnings.warn(f"column {name!r} not found; left out of the cast", stacklevel=2)
            continue
        col = F.col(f"`{name}`")
        if tag == "str":
            casts[name] = _as_text(col, types[name])
        elif tag == "int":
            casts[name] = lenient_int(_as_text(col, types[name]))
        elif tag == "float":
            casts[name] = lenient_money(_as_text(col, types[name]))
    return df.withColumns(casts) if casts else df
