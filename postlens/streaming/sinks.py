"""Exactly-once table sinks for Structured Streaming, and readers that compact them.

``BatchLog`` is a ``foreachBatch`` writer: every micro-batch is written to its own
folder ``<table>/batch_id=<n>`` in overwrite mode, so a batch that Spark replays after
a failure or restart replaces its earlier partial write instead of adding rows twice.
The query's checkpoint records which batches are committed; together they give an
exactly-once table.

Readers turn the log into the current result: the latest row per key (for aggregates
written in update mode) or every row (for appended facts).
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


class BatchLog:
    """``foreachBatch`` callable that appends each micro-batch under ``folder`` once."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.folder}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    """All rows of a batch log with their ``batch_id``; None when nothing is written yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(folder.rstrip("/"))
    except AnalysisException:  # no batch written yet
        return None


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the last batch that wrote it (update-mode aggregates)."""
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *(F.col(f"v.{c}").alias(c) for c in values))



def _snapshots(folder: str) -> str:
    return f"{folder.rstrip('/')}.snapshots"


def current_rows(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame | None:
    """The latest row per key of an update-mode batch log, reading the newest snapshot
    (see ``compact``) plus only the batches written after it."""
    log = read_log(spark, folder)
    if log is None:
        return None
    try:
        snaps = spark.read.parquet(_snapshots(folder))
    except AnalysisException:  # never compacted
        return latest_per_key(log, keys)
    upto = snaps.agg(F.max("upto")).first()[0]
    base = snaps.where(F.col("upto") == upto).drop("upto")
    # batch_id is the log's partition column, so older batches are pruned, not read.
    return latest_per_key(base.unionByName(log.where(F.col(BATCH) > upto)), keys)


def compact(spark: SparkSession, folder: str, keys: list[str]) -> int | None:
    """Fold every batch written so far into a snapshot; returns the last batch folded.

    Readers then skip the folded batches, so reading stays proportional to the number
    of keys and recent batches rather than to the stream's whole history. Run it
    between micro-batches or from a separate schedule; it only adds a snapshot.
    """
    log = read_log(spark, folder)
    if log is None:
        return None
    upto = log.agg(F.max(BATCH)).first()[0]
    rows = current_rows(spark, folder, keys)
    rows.withColumn(BATCH, F.lit(upto)).write.mode("overwrite").parquet(
        f"{_snapshots(folder)}/upto={upto}")
    return upto
