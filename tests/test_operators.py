"""Operators: gap-free ids, first-per-key, skew-safe outer joins, graph walks."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellscope.operators.dedup import first_per_key, latest_per_key, one_per_copy
from sellscope.operators.graph import connected_components
from sellscope.operators.ids import with_gapless_id
from sellscope.plans.networks import chain_roots, ean_alias_groups
from tests.tables import CATALOG_SCHEMA, FOCUS_SCHEMA, STORE_SCHEMA, store


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None, "hot"]), st.integers(0, 50)), min_size=0, max_size=60),
       st.integers(1, 7))
def test_gapless_id_follows_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v long")
    got = [tuple(r) for r in with_gapless_id(df, ["k", "v"], num_partitions=parts).orderBy("ID").collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert [g[:2] for g in got] == [tuple(e) for e in expected]
    assert [g[2] for g in got] == list(range(1, len(rows) + 1))


def test_hot_key_spreads_over_partitions(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, v long")
    numbered = with_gapless_id(df, ["k", "v"], num_partitions=8)
    assert numbered.agg(F.max("ID")).collect()[0][0] == 3030
    sizes = [r[0] for r in numbered.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert max(sizes) < 3030


def test_first_per_key_nulls_last(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", 2, 2), ("b", None, 3)], "k string, o long, x long")
    assert sorted(tuple(r) for r in first_per_key(df, ["k"], ["o"]).collect()) == [("a", 2, 2), ("b", None, 3)]


def test_connected_components_long_path(spark):
    n = 40
    v = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)] + [("solo",)], "v string")
    e = spark.createDataFrame([(f"n{i + 1:03d}", f"n{i:03d}") for i in range(n - 1)], "src string, dst string")
    labels = dict(connected_components(v, e).collect())
    assert set(labels.values()) == {"n000", "solo"}


def _walk(parents):
    out = {}
    for v in parents:
        path, seen = [v], {v: 0}
        while parents[path[-1]] is not None:
            n = parents[path[-1]]
            if n in seen:
                m = min(path[seen[n]:])
                out[v] = (m, path.index(m))
                break
            seen[n] = len(path)
            path.append(n)
        else:
            out[v] = (path[-1], len(path) - 1)
    return out


def test_chain_roots_deep_chains_and_cycles(spark):
    # made-up registry: a 5-level chain, a 3-cycle with a tail, a self-reference, an unknown chain id, a repeated store
    rows = [store("A", None, row=1), store("B", "A", row=2), store("C", "B", row=3), store("D", "C", row=4), store("E", "D", row=5),
            store("X", "Y", row=6), store("Y", "Z", row=7), store("Z", "X", row=8), store("T", "Y", row=9), store("U", "T", row=10),
            store("S", "S", row=11), store("Q", "NOPE", row=12), store("B", "Q", row=13), store(None, "A", row=14)]
    reg = spark.createDataFrame(rows, STORE_SCHEMA)
    got = {r["CNPJ"]: (r["RAIZ"], r["NIVEL"]) for r in chain_roots(reg).collect()}
    parents = {"A": None, "B": "A", "C": "B", "D": "C", "E": "D", "X": "Y", "Y": "Z", "Z": "X", "T": "Y", "U": "T", "S": None, "Q": None}
    assert got == _walk(parents)
    assert got["E"] == ("A", 4) and got["U"] == ("X", 4) and got["Z"] == ("X", 1)


def test_ean_alias_groups_follow_links(spark):
    catalog = spark.createDataFrame([("1", "P", "HC", "f", 1), (" 5 ", "P", "HC", "f", 2), ("  ", "P", "HC", "f", 3)], CATALOG_SCHEMA)
    focus = spark.createDataFrame([("HC", "1", "2; 3", 1), ("FR", "3", " 4 ", 2), ("PC", "9", None, 3)], FOCUS_SCHEMA)
    got = {r["EAN"]: (r["GRUPO"], r["TAMANHO"]) for r in ean_alias_groups(catalog, focus).collect()}
    assert got == {"1": ("1", 4), "2": ("1", 4), "3": ("1", 4), "4": ("1", 4), "5": ("5", 1), "9": ("9", 1)}


def test_range_partitions_grow_with_rows(spark):
    from sellscope.operators.ids import partitions_for

    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(spark, None) == base
    assert partitions_for(spark, 10) == base
    assert partitions_for(spark, 5_000_000_000) == 5000
    assert partitions_for(spark, 2500, rows_per_partition=100) == max(base, 25)


def test_latest_per_key_sorts_only_after_the_shuffle(spark):
    rows = [("a", 1, "old"), ("a", 3, "new"), ("a", 3, "new"), ("b", None, "x"), ("b", 2, "y"), (None, None, "z")]
    found = latest_per_key(spark.createDataFrame(rows, "k string, at long, x string"), ["k"], "at")
    assert sorted(map(tuple, found.collect()), key=str) == [("a", 3, "new"), ("b", 2, "y"), (None, None, "z")]
    before_shuffle = found._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in before_shuffle and "WindowGroupLimit" not in before_shuffle


def test_one_per_copy(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "k long, at long, x string")
    assert sorted(map(tuple, one_per_copy(df, ["k", "at"]).collect())) == [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]


def test_keys_with_one_row_stay_where_they_are(spark):
    rows = spark.range(0, 400, numPartitions=5).select((F.col("id") % 390).alias("k"), F.col("id").alias("at"))
    placed = rows.withColumn("place", F.spark_partition_id()).localCheckpoint()
    found = latest_per_key(placed, ["k"], "at").withColumn("now", F.spark_partition_id()).collect()
    assert sorted((r["k"], r["at"]) for r in found) == sorted([(k, k + 390) if k < 10 else (k, k) for k in range(390)])
    assert all(r["now"] == r["place"] for r in found if r["k"] >= 10)


def test_gapless_id_stages_its_rows_tightly(spark, tmp_path):
    with_gapless_id(spark.range(20), ["id"], num_partitions=2, staging_dir=f"{tmp_path}/staged")
    files = list((tmp_path / "staged").glob("*.parquet"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)
