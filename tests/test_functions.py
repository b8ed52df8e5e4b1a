"""Value rules: lenient casts, cents rounding, trimming and header normalisation."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sellscope.functions import cents, int_or_zero, lenient_int, lenient_money, normalize_header, normalize_header_col, strip_ws
from sellscope.functions.values import cents, int_or_zero, lenient_int
from sellscope.plans.history import month_close


def _eval(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_int(spark):
    values = ["3.9", "-3.9", " 7 ", "1e3", "1,5", "abc", "1d", "NaN", "inf", "", None, "00123", "2f"]
    assert _eval(spark, values, lenient_int) == [3, -3, 7, 1000, 0, 0, 0, 0, 0, 0, 0, 123, 0]


def test_lenient_money(spark):
    values = ["0.125", "1.015", "0.545", "0.575", "abc", "NaN", None, "1.500,00", "-2.555"]
    expected = ["0.12", "1.01", "0.55", "0.57", "0.00", "0.00", "0.00", "0.00", "-2.56"]
    assert _eval(spark, values, lenient_money) == [Decimal(e) for e in expected]


def test_cents_on_doubles(spark):
    values = [60.125, 1.015, 0.545, None, float("nan"), float("inf"), 333.34]
    expected = ["60.12", "1.01", "0.55", "0", "0", "0", "333.34"]
    assert _eval(spark, values, cents, "double") == [Decimal(e) for e in expected]


def test_int_or_zero(spark):
    assert _eval(spark, [3.9, -3.9, None, float("nan"), 1e30], int_or_zero, "double") == [3, -3, 0, 0, 0]


def test_strip_ws_removes_tabs_and_no_break_spaces(spark):
    assert _eval(spark, [" a b ", "\tx ", None, "y"], strip_ws) == ["a b", "x", None, "y"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("EAN Regular ", "EAN_REGULAR"),
        ("Classificação PDV", "CLASSIFICACAO_PDV"),
        ("Valor (R$)", "VALOR_R$"),
        ("Mês", "MÊS"),
        ("100% do ganho", "100%_DO_GANHO"),
        ("a  b", "A__B"),
        ("Valo Mínimo para considerar Positivada", "VALO_MINIMO_PARA_CONSIDERAR_POSITIVADA"),
    ],
)
def test_normalize_header(raw, expected):
    assert normalize_header(raw) == expected
    assert normalize_header(normalize_header(raw)) == expected


def test_normalize_header_column_matches_python(spark):
    raws = ["EAN Regular ", "Classificação PDV", "Valor (R$)", "Mês", "100% do ganho", "a  b", " Outros EANS válidos"]
    assert _eval(spark, raws, normalize_header_col) == [normalize_header(r) for r in raws]


def test_normalize_columns_and_collisions(spark):
    from sellscope.functions import normalize_columns

    df = spark.createDataFrame([(1, 2)], "`EAN Regular ` long, `Classificação PDV` long")
    assert normalize_columns(df).columns == ["EAN_REGULAR", "CLASSIFICACAO_PDV"]
    clash = spark.createDataFrame([(1, 2)], "`a b` long, `A_B` long")
    with pytest.raises(ValueError, match="both normalise"):
        normalize_columns(clash)


def test_cast_columns(spark):
    from sellscope.functions import cast_columns

    df = spark.createDataFrame([(7891234567890.0, "3.9", "1.015", "x"), (None, "abc", None, "y")], "EAN double, Q string, V string, K string")
    with pytest.warns(UserWarning, match="MISSING"):
        out = cast_columns(df, {"EAN": "str", "Q": "int", "V": "float", "K": "unknown", "MISSING": "int"})
    rows = [tuple(r) for r in out.collect()]
    assert rows == [("7891234567890", 3, Decimal("1.01"), "x"), (None, 0, Decimal("0.00"), "y")]
    assert dict(out.dtypes) == {"EAN": "string", "Q": "bigint", "V": "decimal(18,2)", "K": "string"}


def test_pad_id(spark):
    from sellscope.functions import pad_id

    values = ["57000445", "00000057000445", "123456789012345", "12.345.678/0001-99", None, "1 "]
    assert _eval(spark, values, pad_id) == ["00000057000445", "00000057000445", "123456789012345", "12.345.678/0001-99", None, "1 "]


def test_large_whole_numbers_keep_every_digit(spark):
    row = spark.range(1).select(
        int_or_zero(F.lit(9007199254740993)).alias("a"), lenient_int(F.lit("9007199254740993")).alias("b"), int_or_zero(F.lit(-3.9)).alias("c")
    ).first()
    assert tuple(row) == (9007199254740993, 9007199254740993, -3)


def test_amount_out_of_range_is_an_error(spark):
    with pytest.raises(Exception, match="amount out of range"):
        spark.range(1).select(cents(F.lit(2e16))).collect()


def test_month_close_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    frame = spark.createDataFrame([(2024, 12), (2025, 2)], "ANO long, MES_NUM long")
    try:
        found = []
        for name in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append([r[0] for r in frame.select(F.unix_seconds(month_close())).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [[1739145600, 1744243200]] * 2  # 10 February and 10 April 2025, 00:00 UTC
