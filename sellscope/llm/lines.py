"""Removing lines that repeat, exactly or almost, across and within documents.

Two lines are alike if few characters must be changed, added or removed between them: how many
may be grows with the length of the shorter line (``EDITS``). A line stays where it first occurs
(by doc_id and position); it is removed wherever it repeats, and everywhere if a line that is
alike, but not equal, occurs earlier.

Almost equal lines are found by a segment join. For k edits, take k + 1 segments of equal width
from the shorter line, one half of them counted from its start and the other from its end. The
edits must leave one segment unchanged that has no more edits between it and its own end of
the line than there are segments, so it lies in the longer line at nearly the same distance from
that end. Every distinct line therefore enters an index with its own segments and probes the
index with its substrings at these few places. The width is rounded, so that lines of similar
length share it. Lines that share a key become candidates only if their counts of a few common letters
allow it, as an edit adds at most one letter and takes away one. More letters are counted before texts
are compared. Candidates are confirmed by Spark's edit distance, long ones by a band that keeps one bit per diagonal
in whole numbers. Lines are joined in ``SLICES`` classes of
length, one after the other, and each class's shuffle files are deleted at its end. Everything runs
in DataFrame functions.

Defined results: blank lines are left alone; lines under ``min_chars`` characters are only compared for
equality, as little of them would be left unchanged. A null text stays null. Rows that repeat a document as a whole
(same id, same text) are treated alike. Documents without an id count as the last ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.llm.fingerprints import bind
from sellscope.session import deleted_shuffles, scratch_path, unsorted_partitions
from sellscope.sources.tables import read_table

EDITS = {20 * n: n for n in range(1, 9)}  # edits allowed from a length on: one for 20 characters
MIN_CHARS = 20
LETTERS = "eaionst"  # counted in every line; any choice keeps the result right
MORE_LETTERS = "abcdefghijklmnopqrstuvwxyzáéíóúñäöüß ,.0123456789"  # counted in lines that have candidates
_SEVENS = [MORE_LETTERS[i : i + 7] for i in range(0, len(MORE_LETTERS), 7)]
LONG = 1000  # characters from which on two lines are compared by the band
SLICES = 4  # classes of line length that are joined one after the other
FILTER_BITS = 1 << 26  # size of the filters below: 8 MB at most, whatever the number of documents


def _allowed(size: Column, edits: dict[int, int]) -> Column:
    """Edits allowed between a line of ``size`` characters and a longer one."""
    return F.coalesce(*[F.when(size >= least, F.lit(n)) for least, n in sorted(edits.items(), reverse=True)], F.lit(0))


def _places(edits: int, shifted: bool) -> Column:
    """(segment, from_end, shift) of the segments, or of all substrings that can equal one."""
    from_start = edits // 2 + 1
    return F.array(*[
        F.struct(F.lit(i).alias("segment"), F.lit(from_end).alias("from_end"), F.lit(shift).alias("shift"))
        for from_end, count in ((False, from_start), (True, edits + 1 - from_start))
        for i in range(count)
        for shift in (range(-i, i + 1) if shifted else [0])
    ])


def _grid(size: Column, edits: dict[int, int]) -> Column:
    """Number of edits and width of the segments for a line of ``size`` characters; the width keeps three binary digits."""
    allowed = _allowed(size, edits)
    width = F.floor(size / (allowed + 1)).cast("int")
    low = F.greatest(F.length(F.bin(width)) - 3, F.lit(0))
    return F.struct(allowed.alias("edits"), F.call_function("shiftleft", F.call_function("shiftright", width, low), low).alias("width"))


def with_keys(lines: DataFrame, edits: dict[int, int], probing: bool) -> DataFrame:
    """One row with a ``key`` for each segment of every line, or for each substring with which it probes.

    A key is a hash of a substring, its segment and the grid. A line probes for all lines that are as
    long or shorter by the allowed edits.
    """
    size = F.col("size")
    places = F.array(*[_places(n, probing) for n in range(max(edits.values()) + 1)])
    grid, place = F.col("grid"), F.col("place")
    near, far = grid["width"] * place["segment"], size - grid["width"] * (place["segment"] + 1)
    start = F.when(place["from_end"], far).otherwise(near) + place["shift"]
    # four bytes for each character, so that a substring is found without counting characters
    substring = F.substr("wide", start * 4 + 1, grid["width"] * 4)
    wide = lines.withColumn("wide", F.encode("line", "UTF-32")).drop("line")
    if probing:
        shortest = F.greatest(size - _allowed(size, edits), F.lit(0))
        grids = F.array_distinct(F.transform(F.sequence(shortest, size), lambda n: _grid(n, edits)))
        by_size = lines.select("size").distinct().select("size", grids.alias("grids"))  # as few rows as there are lengths
        # explode_outer, as a filter on the grids would build them for every line
        gridded = wide.join(F.broadcast(by_size), "size").withColumn("grid", F.explode_outer("grids")).drop("grids")
    else:
        gridded = wide.withColumn("grid", _grid(size, edits))
    return (
        gridded.withColumn("place", F.explode(F.get(places, grid["edits"])))
        .withColumn("key", F.xxhash64(substring, place["segment"], place["from_end"], grid["edits"], grid["width"]))
        .drop("wide", "grid", "place")
    )


def _count(line: Column, letter: str) -> Column:
    return ((F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))) / len(letter.encode())).cast("int")


def letter_counts(line: Column, edits: Column, letters: str = LETTERS) -> Column:
    """Counts of up to seven ``letters``, up to 127 each, and above them the edits allowed, in one number of eight bytes."""
    counts = [F.least(_count(line, c), F.lit(127)).cast("long") for c in letters]
    return reduce(lambda x, y: F.shiftleft(x, 8) + y, counts, edits.cast("long"))


def surplus_letters(a: list[Column], b: list[Column]) -> Column:
    """How many letters one of two lines has more than the other, the greater number of both; for their ``letter_counts``.

    All seven counts of a number are compared at once: the free high bit of each byte tells where ``x`` has not less.
    """
    high, low, even = (F.lit(int(byte * 7, 16)).cast("long") for byte in ("80", "7f", "01"))
    pairs = F.lit(0x00FF00FF00FF00FF).cast("long")

    def more(x: Column, y: Column) -> Column:
        apart = x.bitwiseAND(low).bitwiseOR(high) - y.bitwiseAND(low)
        return apart.bitwiseAND(F.shiftright(apart, 7).bitwiseAND(even) * 127)

    def surplus(x: list[Column], y: list[Column]) -> Column:
        by_pair = reduce(lambda p, q: p + q, [n.bitwiseAND(pairs) + F.shiftright(n, 8).bitwiseAND(pairs) for n in map(more, x, y)])
        return by_pair % 0xFFFF  # the sum of its four parts of 16 bits

    return F.greatest(surplus(a, b), surplus(b, a))


def may_be_alike(a: Column, b: Column) -> Column:
    """False only if one line has more surplus letters than the edits allowed; for two ``letter_counts``."""
    return surplus_letters([a], [b]) <= F.least(F.shiftright(a, 56), F.shiftright(b, 56))


def candidate_pairs(lines: DataFrame, edits: dict[int, int], path: str) -> DataFrame:
    """Pairs (a, b) of line_key, a < b, that share a key; ``lines`` has line_key, size, letters and line."""
    spark = lines.sparkSession
    most = max(edits.values())
    cuts = lines.agg(F.percentile_approx("size", [i / SLICES for i in range(1, SLICES)])).first()[0] or []
    edges = [0, *sorted(set(cuts)), None]
    with deleted_shuffles(spark):
        for k, (low, high) in enumerate(zip(edges, edges[1:])):
            own = F.col("size") >= low
            short = lines.where(own if high is None else own & (F.col("size") < high))
            long = lines.where(own if high is None else own & (F.col("size") < high + most))
            indexed = with_keys(short, edits, False).select("key", F.col("line_key").alias("a"), F.col("letters").alias("letters_a"))
            probing = with_keys(long, edits, True).select("key", F.col("line_key").alias("b"), F.col("letters").alias("letters_b"))
            (
                indexed.hint("shuffle_hash").join(probing, "key").where((F.col("a") != F.col("b")) & may_be_alike(F.col("letters_a"), F.col("letters_b")))
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                .write.parquet(f"{path}/slice={k}")
            )
    return spark.read.parquet(path).select("a", "b").distinct()


def _common_start(a: Column, b: Column) -> Column:
    """Number of equal characters at the start of two strings, by halving steps."""
    room = F.least(F.length(a), F.length(b))
    steps = F.transform(F.sequence(F.lit(30), F.lit(0)), lambda i: F.pow(F.lit(2), i).cast("int"))
    return F.aggregate(
        F.filter(steps, lambda step: step <= room), F.lit(0),
        lambda done, step: F.when((done + step <= room) & (F.substr(a, done + 1, step) == F.substr(b, done + 1, step)), done + step).otherwise(done),
    )


def _band_reaches(p: Column, t: Column, edits: int, allowed: Column) -> Column:
    """Whether two arrays of characters are within ``allowed`` edits, one bit per diagonal of a band for ``edits``.

    State e holds a bit for each diagonal on which the characters read so far can be matched with
    at most e edits.
    """
    mask = (1 << (2 * edits + 1)) - 1
    start = [sum(1 << (edits + d) for d in range(e + 1)) for e in range(edits + 1)]

    def step(state: Column, j: Column) -> Column:
        equal = reduce(
            lambda x, y: x.bitwiseOR(y),
            [F.when(F.get(p, j + d) == F.get(t, j), F.lit(1 << (d + edits)).cast("long")).otherwise(F.lit(0).cast("long")) for d in range(-edits, edits + 1)],
        )
        def following(equal: Column) -> Column:
            new = [state[0].bitwiseAND(equal)]
            for e in range(1, edits + 1):
                changed = state[e - 1].bitwiseOR(F.shiftright(state[e - 1], 1)).bitwiseOR(F.shiftleft(new[e - 1], 1))
                new.append(state[e].bitwiseAND(equal).bitwiseOR(changed).bitwiseAND(F.lit(mask).cast("long")))
            return F.array(*new)

        return bind(equal, following)

    places = F.filter(F.sequence(F.lit(0), F.size(t)), lambda j: j < F.size(t))
    last = F.aggregate(places, F.array(*[F.lit(s).cast("long") for s in start]), step)
    diagonal = F.size(p) - F.size(t) + edits
    wanted = F.when(diagonal.between(0, 2 * edits), F.pow(F.lit(2), diagonal).cast("long")).otherwise(F.lit(0).cast("long"))
    return last[allowed].bitwiseAND(wanted) != 0


def within_edits(a: Column, b: Column, max_edits: int, allowed: Column | None = None) -> Column:
    """Whether the edit distance of two strings is at most ``allowed``, itself at most ``max_edits`` (and that if not given).

    Strings are compared only between their equal starts and ends, which never need an edit. Spark's own edit
    distance takes a time that grows with the square of what is left, so if that is long, the band compares it.
    """

    def between(pair: Column) -> Column:
        return bind(_common_start(pair["a"], pair["b"]), lambda n: F.struct(F.reverse(F.substr(pair["a"], n + 1)).alias("a"), F.reverse(F.substr(pair["b"], n + 1)).alias("b")))

    def letters(text: Column) -> Column:
        return F.filter(F.split(text, ""), lambda c: c != "")

    limit = F.lit(max_edits) if allowed is None else allowed
    middle = bind(bind(F.struct(a.alias("a"), b.alias("b")), between), between)

    def reached(m: Column) -> Column:
        by_band = bind(F.struct(letters(m["a"]).alias("a"), letters(m["b"]).alias("b")), lambda c: _band_reaches(c["a"], c["b"], max_edits, limit))
        return F.when(F.greatest(F.length(m["a"]), F.length(m["b"])) <= LONG, F.call_function("levenshtein", m["a"], m["b"], limit) >= 0).otherwise(by_band)

    return bind(middle, reached)


def _with_listed(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Adds ``listed``: false only if the row's ``key``, a hash, is surely not among those of ``keys``.

    A bitmap of the keys of fixed size is sent to the rows, so that most of those that a join
    would not match are never shuffled. The join itself stays exact.
    """

    def slot(df: DataFrame) -> DataFrame:
        place = F.pmod(key, F.lit(FILTER_BITS)) + 1
        return df.withColumns({"slot": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)})

    bitmap = slot(keys.select(key)).groupBy("slot").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False))
    return slot(rows).join(F.broadcast(bitmap), "slot", "left").select(*rows.columns, listed.alias("listed"))


def _numbered(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), F.xxhash64("doc_id", "text").alias("doc_key"), "text")


def _confirmed(likely: DataFrame, texts: DataFrame, most: int, path: str) -> DataFrame:
    """The ``late`` lines of ``likely`` pairs that are within the edits allowed of an earlier line.

    One such line is enough, so partners take turns, the earliest first and ever more at once; what is confirmed
    is not compared again. Without this, a group of near copies would be compared all with all.
    """
    spark = likely.sparkSession
    early, late = (texts.select(F.col("line_key").alias(k), F.col("line").alias(f"{k}_line")) for k in ("early", "late"))
    last, done, round_, found = likely.agg(F.max("turn")).first()[0] or 0, 0, 0, likely.select("late").limit(0)
    while done < last or not round_:
        upto = max(1, 8 * done)
        waiting = likely.where((F.col("turn") > done) & (F.col("turn") <= upto)).join(found, "late", "left_anti")
        (
            waiting.join(early, "early").join(late, "late").where(within_edits(F.col("early_line"), F.col("late_line"), most, F.col("allowed")))
            .select("late").distinct().write.parquet(f"{path}/round={round_}")
        )
        found, done, round_ = spark.read.parquet(path).select("late"), upto, round_ + 1
    return found


def repeated_lines(documents: DataFrame, max_edits: int | dict[int, int] = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_key, position) of every line to remove; positions count from 0.

    ``max_edits`` is one number for all lines, or one for each least length.
    """
    edits = {0: max_edits} if isinstance(max_edits, int) else max_edits
    spark = documents.sparkSession
    root = scratch_path(spark, "lines")
    lines = (
        _numbered(documents).select("doc", "doc_key", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .where(F.trim("line") != "")
        .withColumns({"line_key": F.xxhash64("line"), "size": F.length("line")})
    )
    # most lines come once: only the others are shuffled with their text
    lines.groupBy("line_key").count().where("count > 1").select("line_key").write.parquet(f"{root}/repeated-keys")
    place = F.struct("doc", "doc_key", "position")
    compared = F.when(F.col("size") >= min_chars, F.col("line"))
    with unsorted_partitions(spark, 2):
        (
            _with_listed(lines, spark.read.parquet(f"{root}/repeated-keys"), "line_key")
            .select("line_key", "size", place.alias("place"), compared.alias("line"), letter_counts(compared, _allowed(F.col("size"), edits)).alias("letters"), "listed")
            .write.option("compression", "zstd").partitionBy("listed").parquet(f"{root}/lines")
        )
    columns = "line_key long, size int, place struct<doc: long, doc_key: long, position: int>, line string, letters long"
    stored = spark.read.schema(f"{columns}, listed boolean").parquet(f"{root}/lines")
    (
        stored.where("listed").groupBy("line_key", "size").agg(F.min(F.struct("place", "line", "letters")).alias("first"), F.count("*").alias("n"))
        .select("line_key", "size", "first.*", "n").write.option("compression", "zstd").parquet(f"{root}/repeated")
    )
    repeated = spark.read.parquet(f"{root}/repeated")
    distinct = stored.where("not listed").drop("listed").unionByName(repeated.drop("n"))
    pairs = candidate_pairs(distinct.where(F.col("size") >= min_chars).select("line_key", "size", "letters", "line"), edits, f"{root}/pairs")

    pairs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct().write.parquet(f"{root}/named")
    named = spark.read.parquet(f"{root}/named")
    (
        _with_listed(distinct.select("line_key", "place", "line"), named, "line_key").where("listed").drop("listed").join(named, "line_key")
        .withColumn("counts", F.struct(*[letter_counts(F.col("line"), F.lit(0), letters).alias(f"c{n}") for n, letters in enumerate(_SEVENS)]))
        .write.option("compression", "zstd").parquet(f"{root}/texts")
    )
    texts = spark.read.parquet(f"{root}/texts")

    def sides(*columns: Column | str) -> list[DataFrame]:
        return [texts.select(F.col("line_key").alias(k), F.struct(*columns).alias(f"line_{k}")) for k in ("a", "b")]

    left, right = sides("place", F.length("line").alias("size"), "counts")
    allowed = _allowed(F.least("line_a.size", "line_b.size"), edits)
    surplus = surplus_letters(*[[F.col(f"line_{k}.counts.c{n}") for n in range(len(_SEVENS))] for k in ("a", "b")])
    ordered = F.col("line_a.place") < F.col("line_b.place")
    by_place = Window.partitionBy("late").orderBy("place")
    (
        pairs.join(left, "a").join(right, "b").where(surplus <= allowed)
        .select(
            F.when(ordered, F.col("a")).otherwise(F.col("b")).alias("early"), F.when(ordered, F.col("b")).otherwise(F.col("a")).alias("late"),
            F.least("line_a.place", "line_b.place").alias("place"), allowed.alias("allowed"),
        )
        .withColumn("turn", F.row_number().over(by_place)).drop("place")
        .write.parquet(f"{root}/likely")
    )
    alike = _confirmed(spark.read.parquet(f"{root}/likely"), texts, max(edits.values()), f"{root}/alike").select(F.col("late").alias("line_key"), F.lit(True).alias("late"))
    single = stored.where("not listed").join(alike, "line_key")
    kept = repeated.join(alike, "line_key", "left").where("n > 1 or late").select("line_key", "size", F.col("place").alias("kept"), "late")
    copies = stored.where("listed").join(kept, ["line_key", "size"]).where(F.col("late") | (F.col("place") != F.col("kept")))
    return single.select("place.doc_key", "place.position").unionByName(copies.select("place.doc_key", "place.position"))


def without_repeated_lines(documents: DataFrame, max_edits: int | dict[int, int] = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents with their columns, ``text`` without repeated lines, and ``removed_lines``.

    ``removed_lines`` has the positions of the lines taken out (empty if none were).
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "removed-lines")
    repeated_lines(documents, max_edits, min_chars).groupBy("doc_key").agg(F.sort_array(F.collect_set("position")).alias("positions")).write.parquet(path)
    removed = spark.read.parquet(path)
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("doc_key"), F.struct(*documents.columns).alias("document"))
    lines = F.split("document.text", "\n")
    kept = bind(lines, lambda x: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("positions")), lambda i: x[i]), "\n"))
    text = F.when(F.col("positions").isNull(), F.col("document.text")).otherwise(kept)
    marked = _with_listed(keyed, removed, "doc_key")
    whole = marked.where("not listed").withColumn("positions", F.lit(None).cast("array<int>"))
    return marked.where("listed").join(removed, "doc_key", "left").unionByName(whole).select(
        *[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns],
        F.coalesce("positions", F.array().cast("array<int>")).alias("removed_lines"),
    )


def unique_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``documents`` without repeated lines: doc_id, text and the positions removed."""
    return without_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
