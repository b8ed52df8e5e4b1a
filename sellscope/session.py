"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes. Timestamps are compared in UTC (month closes are
# defined at 00:00 UTC); adaptive execution re-plans joins at runtime, turning a
# sort-merge join into a broadcast join only when the measured side is below
# spark.sql.autoBroadcastJoinThreshold, and splitting skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "sellscope", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Jobs write intermediate tables and checkpoints there, never to a machine-local
    folder, so that a lost executor can always re-read them. The folder must be set
    by whoever runs the session.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/sellscope-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def deleted_shuffles(spark: SparkSession):
    """Within this block, Spark deletes the shuffle files of every query when it ends.

    For jobs of several large steps that each write their result; otherwise the files of all steps
    stay until the garbage collector finds them.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def unsorted_partitions(spark: SparkSession, folders: int):
    """Within this block, a task writes to up to ``folders`` partition folders at once; it need not sort its rows by folder first."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(folders))
