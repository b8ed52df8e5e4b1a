"""Near-duplicate documents: MinHash with banding, checked links, connected components.

1. Every document becomes a set of word shingles. Documents with equal sets form a class,
   spoken for by its least doc_id, so thousands of copies cost one row from here on.
2. Many universal hash minima of each set are cut into bands. Classes that agree in a band
   share a bucket; every bucket gives each member one edge to its least member. The
   components of these edges are the candidate groups.
3. Candidate groups are cut into tiles of at most ``TILE`` classes. Within a tile,
   signatures rank the pairs and the full sets confirm them; pairs that are already
   connected are passed over, so a dense group of n texts takes about n checks.
4. In groups larger than one tile, what did not join the group's main component is then
   compared with all tiles of the group.
5. The confirmed links give the final components.

Joins with tables that grow with the documents are merge joins at every size, so that small and
large corpora run alike. With the default bands, a pair at a similarity of 0.8 is missed as a candidate with a
chance of three in a million.

Defined results: a text that is null or without words has an empty set and is linked with
nothing. Rows that repeat a doc_id are one document if their texts are equal. A document
without a doc_id is never linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.llm.components import star_components
from sellscope.llm.shingles import mix, shingle_set, signature, universal_hashes
from sellscope.session import scratch_path
from sellscope.sources.tables import read_table

BANDS, ROWS = 32, 5
TILE = 1024  # classes compared in one task at a time
_DOUBT = 0.25  # a signature this far below the threshold (7 standard errors) rules a pair out


def _sketches(size: int):
    """Per document: set size, a 128-bit hash of the set, and one bucket number per band."""
    hashes = universal_hashes(BANDS * ROWS)
    weights = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                s = shingle_set(text, size)
                if len(s):
                    bands = mix((mix(signature(s, hashes)).reshape(BANDS, ROWS) * weights).sum(1)).view(np.int64)
                    rows.append((doc_id, len(s), int(s.sum().view(np.int64)), int(mix(s).sum().view(np.int64)), bands))
                else:
                    rows.append((doc_id, 0, 0, 0, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "bands"]).astype({"doc_id": "Int64"})

    return sketch


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` hundredths of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def tile_links(nodes: list, texts: list[str], known: list, size: int, percent: int) -> list[tuple]:
    """Links that connect all similar texts of one tile, without repeating known connections.

    ``known`` names the component that each node is already in (equal values are connected).
    Every linked node gets one link, to the least node that it is connected with in this tile.
    """
    hashes = universal_hashes(BANDS * ROWS)
    sets = [shingle_set(t, size) for t in texts]
    signs = np.stack([signature(s, hashes) for s in sets])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(1, len(nodes)):
        likeness = (signs[:i] == signs[i]).mean(1)
        for j in np.argsort(-likeness, kind="stable"):
            if likeness[j] < percent / 100 - _DOUBT:
                break
            a, b = find(known[i]), find(known[j])
            if a != b and similar(sets[i], sets[j], percent):
                parent[a] = b
    least = {}
    for node, component in sorted(zip(nodes, known, strict=True)):
        least.setdefault(find(component), node)
    return [(node, least[find(component)]) for node, component in zip(nodes, known, strict=True) if least[find(component)] != node]


def _links_by_tile(members: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (u, v) within each tile of ``members`` (tile, whole, node, known).

    ``whole`` marks tiles that hold their entire group; their links already are its components.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, rows = None, []

        def close():
            links = tile_links(*map(list, zip(*rows, strict=True)), size, percent) if len(rows) > 1 else []
            return pd.DataFrame(links, columns=["u", "v"], dtype="int64").assign(whole=tile is not None and tile[1])

        for batch in batches:
            for key, whole, node, text, known in zip(batch["tile"], batch["whole"], batch["node"], batch["text"], batch["known"], strict=True):
                if (key, whole) != tile:
                    yield close()
                    tile, rows = (key, whole), []
                rows.append((node, text, known))
        yield close()

    texts = documents.select(F.col("doc_id").alias("node"), "text")
    return (
        texts.join(members, "node")
        .repartition("tile").sortWithinPartitions("tile", "node")
        .select("tile", "whole", "node", "text", "known")
        .mapInPandas(compare, "u long, v long, whole boolean")
    )


def _remaining_tiles(tiles: DataFrame, components: DataFrame) -> DataFrame:
    """Tiles that compare what is outside a group's main component with all of that group."""
    placed = tiles.join(components, "node", "left").select("group", "part", "parts", "node", F.coalesce("component", "node").alias("known")).distinct()
    sizes = placed.groupBy("group", "known").agg(F.countDistinct("node").alias("n"))
    main = sizes.groupBy("group").agg(F.max_by("known", F.struct("n", "known")).alias("main"))
    outside = placed.join(main, "group").where("known != main").select("group", "parts", "node", "known").distinct()
    chunks = outside.groupBy("group").agg(F.ceil(F.count("*") / TILE).alias("chunks"))
    rest = outside.join(chunks, "group").withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(1)), "chunks"))
    left = rest.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    right = placed.join(chunks, "group").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    both = left.select("group", "part", "chunk", "node", "known").union(right.select("group", "part", "chunk", "node", "known")).distinct()
    return both.select(F.xxhash64("group", "part", "chunk").alias("tile"), F.lit(False).alias("whole"), "node", "known")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when their sets of ``size``-word shingles share at least
    ``percent`` hundredths of their union; ``component_id`` is the least doc_id that links
    lead to, and ``kept`` marks that document.
    """
    spark = documents.sparkSession
    root = scratch_path(spark, "near")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    sketches = stored(
        documents.mapInPandas(_sketches(size), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches"
    )
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(linkable.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("node")), "classes")
    entries = (
        linkable.join(classes.select(F.col("node").alias("doc_id"), "set_a", "set_b").hint("merge"), ["doc_id", "set_a", "set_b"])
        .select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("band", "bucket"))
        .select("node", F.xxhash64("band", "bucket").alias("bucket"))
    )
    shared = entries.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    candidates = entries.join(shared.hint("merge"), "bucket").where("node != least").select(F.col("node").alias("u"), F.col("least").alias("v")).distinct()
    groups = stored(star_components(candidates).withColumnRenamed("component", "group"), "groups")

    parts = groups.groupBy("group").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = groups.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    centres = parts.where("parts > 1").select("group", F.col("group").alias("node"), "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    tiles = stored(tiles.select("group", "node", "parts", "part").union(centres.select("group", "node", "parts", "part")).distinct(), "tiles")
    # a repeated doc_id with another text would put a node in a tile twice; one row per class is enough
    texts = documents.where("doc_id is not null")
    members = tiles.select(F.xxhash64("group", "part").alias("tile"), (F.col("parts") == 1).alias("whole"), "node", F.col("node").alias("known")).hint("merge")
    links = stored(_links_by_tile(members, texts, size, percent), "links")
    components = links.where("whole").select(F.col("u").alias("node"), F.col("v").alias("component"))
    large = tiles.where("parts > 1")
    if not large.isEmpty():
        parted = links.where("not whole").select("u", "v")
        # stored first, as Spark then knows their size: what remains is little, and rarely worth a shuffle of all texts
        remaining = stored(_remaining_tiles(large, star_components(parted)), "remaining")
        more = stored(_links_by_tile(remaining, texts, size, percent), "more_links")
        components = components.union(star_components(parted.union(more.select("u", "v"))))

    labels = classes.join(components, "node", "left").select("n_shingles", "set_a", "set_b", F.coalesce("component", "node").alias("component"))
    return (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(labels, ["n_shingles", "set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of ``documents`` on shingles of four words."""
    return near_duplicates(read_table(spark, base_dir, "documents"), size=4)


def without_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document, with all its columns, of each near-duplicate class: that with the least doc_id.

    Documents are told apart by id and text, so an id that repeats with another text is another document, and
    rows that repeat both are one. Documents without an id come last.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "near-kept")
    key = F.xxhash64("doc_id", "text")
    named = near_duplicates(documents.select(key.alias("doc_id"), "text"), size, percent).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    keys = documents.select("doc_id", key.alias("key")).groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("n"))
    keys.join(named.distinct(), "key").write.parquet(path)
    found = spark.read.parquet(path)
    kept = found.groupBy("component_id").agg(F.min(order)["key"].alias("key")).select("key")
    repeated = found.where("n > 1").select("key")
    gone = found.select("key").join(kept, "key", "left_anti")
    whole = documents.select(key.alias("key"), F.struct(*documents.columns).alias("document"))
    once = whole.join(gone.union(repeated), "key", "left_anti")
    several = whole.join(repeated.join(kept, "key", "left_semi"), "key", "left_semi").dropDuplicates(["key"])
    return once.union(several).select(*[F.col("document")[c].alias(c) for c in documents.columns])
