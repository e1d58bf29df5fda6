"""Keeping the post archive current: merging landed batches, purging deleted posts and
maintaining a per-language count table.

Each job writes whole tables under a folder it is given. Tables that change are kept
as numbered versions next to a small log of applied batches, so a job never
overwrites a table it is reading, a rerun of an applied batch changes nothing, and a
stop between the write and the log entry leaves the previous version in force.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators.landing import corrupt_lines
from postlens.sources.landed import deleted_ids, delivery_time, post_lines

ARCHIVE, LANDING = "archive", "landing"


def archive_versions(t: DataFrame) -> DataFrame:
    """Archive rows with all their columns; ``source`` tells where a version came from."""
    return t if "source" in t.columns else t.withColumn("source", F.lit(ARCHIVE))


def landed_versions(lines: DataFrame, layout: T.StructType) -> DataFrame:
    """Good post lines of a landed batch in the archive's ``layout``, received at their delivery time."""
    values = {
        "tweet_id": F.col("j.id"),
        "received_at": delivery_time(),
        "retweeted_id": F.get_json_object("j.retweeted_status", "$.id"),
        "source": F.lit(LANDING),
    }
    return post_lines(lines).select(*[
        values.get(f.name, F.col(f"j.{f.name}")).try_cast(f.dataType).alias(f.name) for f in layout])


def latest_versions(versions: DataFrame) -> DataFrame:
    """One whole row per post id: the version received last; on equal times a landing wins.

    Remaining ties go to the larger follower count, then to a hash of the row, so the
    result does not depend on row order.
    """
    followers = F.col("user.followers_count")
    order = F.struct("received_at", F.col("source") == LANDING, followers.isNotNull(), followers,
                     F.xxhash64(*versions.columns))
    return (versions.groupBy("tweet_id").agg(F.max_by(F.struct(*versions.columns), order).alias("v"))
            .select("v.*"))


def merge_batch(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge a landed batch into archive versions and drop every post a notice deletes.

    The deleted ids are a distinct projection of the batch's notices; the anti join
    lets adaptive execution broadcast them when their measured size is small and
    shuffle otherwise.
    """
    merged = latest_versions(versions.unionByName(landed_versions(lines, versions.schema)))
    return merged.join(deleted_ids(lines), "tweet_id", "left_anti")


def purge_deleted(t: DataFrame, lines: DataFrame) -> DataFrame:
    """Archive rows whose post no deletion notice names; repeated deliveries stay."""
    return t.join(deleted_ids(lines), "tweet_id", "left_anti")


def upsert_archive(spark: SparkSession, t: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Merge ``lines`` into the archive ``t``; write the archive and the quarantine.

    Returns the merged archive as written: every column of ``t`` and ``source``. Merging
    the same batch into the result again gives the same table.
    """
    out = folder.rstrip("/")
    corrupt_lines(lines).write.parquet(f"{out}/quarantine")
    merge_batch(archive_versions(t), lines).write.parquet(f"{out}/archive")
    return spark.read.parquet(f"{out}/archive")


# -- a count table kept current by merging batches -----------------------------------

def lang_counts(df: DataFrame, lang: str = "lang") -> DataFrame:
    return df.groupBy(F.col(lang).alias("lang")).agg(F.count(F.lit(1)).alias("post_count"))


def add_counts(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Per language, the sum of two count tables (null language a group)."""
    return (
        current.unionByName(delta)
        .groupBy("lang").agg(F.sum("post_count").cast("long").alias("post_count"))
    )


class CountTable:
    """A per-language count table under ``folder``: numbered versions plus a batch log.

    ``log`` has one row per applied batch (``batch_id, version``); the current table
    is the highest version in the log.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _log(self):
        try:
            return self.spark.read.parquet(f"{self.folder}/log")
        except AnalysisException:  # no batch applied yet
            return None

    def applied(self) -> dict[str, int]:
        log = self._log()
        return {} if log is None else {r.batch_id: r.version for r in log.collect()}

    def current_version(self) -> int | None:
        applied = self.applied()
        return max(applied.values()) if applied else None

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/v{self.current_version()}")

    def apply(self, batch_id: str, delta: DataFrame) -> DataFrame:
        """Add ``delta`` (lang, post_count) once per ``batch_id``; returns the table."""
        applied = self.applied()
        if batch_id in applied:
            return self.read()
        version = self.current_version()
        new = delta if version is None else add_counts(self.read(), delta)
        nxt = 0 if version is None else version + 1
        new.write.mode("overwrite").parquet(f"{self.folder}/v{nxt}")
        entry = self.spark.createDataFrame([(batch_id, nxt)], "batch_id STRING, version INT")
        entry.write.mode("append").parquet(f"{self.folder}/log")
        return self.read()


def batch_lang_counts(lines: DataFrame) -> DataFrame:
    """Per language, the good post lines of a batch; each line counts once."""
    return lang_counts(post_lines(lines).select(F.col("j.lang").alias("lang")))
