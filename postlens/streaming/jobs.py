"""Structured Streaming jobs over the post archive and over landed JSON lines.

Every job reads a folder of Parquet files as a stream, keeps its progress and state
in ``<work>/checkpoints/...`` and writes its results under ``<work>``; ``work`` must be
on storage the whole cluster shares. Started again with the same ``work`` folder, a
job resumes where it stopped: committed input is never read again and a batch that
was cut short is replayed into the same output folder, so restarts neither lose nor
double rows.

``trigger`` is passed to ``DataStreamWriter.trigger``; the default
``{"availableNow": True}`` processes everything present and stops, which suits
scheduled runs. ``{"processingTime": "1 minute"}`` keeps a job running; the caller
then owns the returned queries.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import parse_created_at, utc_hour
from postlens.operators.authors import sessions_from_posts
from postlens.operators.ranking import top_n_per_group
from postlens.sources.landed import BLANK, MALFORMED, MISTYPED, POST, parse_lines
from postlens.streaming.sinks import BatchLog, compact, current_rows, read_log

AVAILABLE_NOW = {"availableNow": True}


def read_stream(spark: SparkSession, source: str) -> DataFrame:
    """A folder of Parquet files as a stream, with the files' schema.

    A batch takes every file that has arrived since the one before, so that all tasks have
    work and the rows of one delivery, spread over many files, stay in one batch.
    """
    return spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)


def _folder(work: str, name: str) -> str:
    return f"{work.rstrip('/')}/{name}"


def _start(writer, work: str, name: str, trigger: dict):
    query = (
        writer.option("checkpointLocation", _folder(work, f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def _update_log(agg: DataFrame, work: str, name: str, trigger: dict):
    """Run an aggregation in update mode into the batch log ``<work>/<name>``."""
    writer = agg.writeStream.outputMode("update").foreachBatch(BatchLog(_folder(work, name)))
    return _start(writer, work, name, trigger)


# -- running counts over the post stream ---------------------------------------------

UPDATE_LOGS = {
    "language_counts": ["lang"],
    "verified_split": [],
    "country_hashtag_counts": ["country", "text"],
    "hourly_hashtag_counts": ["hour_start", "text"],
}


def compact_logs(spark: SparkSession, work: str) -> dict[str, int | None]:
    """Snapshot every update-mode result under ``work``; see ``sinks.compact``."""
    return {name: compact(spark, _folder(work, name), keys) for name, keys in UPDATE_LOGS.items()}


def run_language_counts(spark: SparkSession, source: str, work: str, trigger=AVAILABLE_NOW):
    """Posts per language (null a group), every row counted once, however late."""
    counts = read_stream(spark, source).groupBy("lang").agg(F.count(F.lit(1)).alias("post_count"))
    return _update_log(counts, work, "language_counts", trigger)


def language_counts(spark: SparkSession, work: str) -> DataFrame:
    rows = current_rows(spark, _folder(work, "language_counts"), ["lang"])
    if rows is None:
        return spark.createDataFrame([], "lang STRING, post_count BIGINT")
    return rows


def run_verified_split(spark: SparkSession, source: str, work: str, trigger=AVAILABLE_NOW):
    """Running counts of posts by verified and by unverified authors."""
    v = F.col("user.verified")
    counts = read_stream(spark, source).agg(
        F.count_if(v).alias("verified"), F.count_if(~v).alias("unverified"))
    return _update_log(counts, work, "verified_split", trigger)


def verified_split(spark: SparkSession, work: str) -> DataFrame:
    """Two rows, ``status, tweet_count``, zero when nothing has arrived."""
    rows = current_rows(spark, _folder(work, "verified_split"), [])
    if rows is None:
        rows = spark.createDataFrame([(0, 0)], "verified BIGINT, unverified BIGINT")
    return rows.select(F.expr(
        "stack(2, 'verified', verified, 'unverified', unverified) AS (status, tweet_count)"))


def run_country_hashtag_counts(spark: SparkSession, source: str, work: str, trigger=AVAILABLE_NOW):
    """Hashtag occurrences per (country, text) for posts with a country."""
    t = read_stream(spark, source)
    pairs = t.where(F.col("place.country").isNotNull()).select(
        F.col("place.country").alias("country"),
        F.explode(F.col("entities.hashtags.text")).alias("text"))
    counts = pairs.groupBy("country", "text").agg(F.count("text").alias("hashtags_count"))
    return _update_log(counts, work, "country_hashtag_counts", trigger)


def top_hashtag_by_country(spark: SparkSession, work: str, n: int = 1) -> DataFrame:
    """Each country's leading hashtag from the current counts."""
    counts = current_rows(spark, _folder(work, "country_hashtag_counts"), ["country", "text"])
    if counts is None:
        return spark.createDataFrame([], "country STRING, text STRING, hashtags_count BIGINT, rn INT")
    return top_n_per_group(counts, "country", "hashtags_count", "text", n)


def run_hourly_hashtag_counts(spark: SparkSession, source: str, work: str, trigger=AVAILABLE_NOW):
    """Hashtag occurrences per (UTC hour of posting, text); every row counts."""
    t = read_stream(spark, source)
    tags = (
        t.select(parse_created_at(F.col("created_at")).alias("ts"),
                 F.explode(F.col("entities.hashtags.text")).alias("text"))
        .where(F.col("ts").isNotNull() & F.col("text").isNotNull() & (F.col("text") != ""))
    )
    counts = tags.groupBy(utc_hour("ts").alias("hour_start"), "text").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return _update_log(counts, work, "hourly_hashtag_counts", trigger)


def trending_hashtags(spark: SparkSession, work: str, k: int = 3) -> DataFrame:
    """The k most used hashtags of every hour: ``hour_start, rn, text, occurrences``."""
    counts = current_rows(spark, _folder(work, "hourly_hashtag_counts"), ["hour_start", "text"])
    if counts is None:
        return spark.createDataFrame([], "hour_start TIMESTAMP, rn INT, text STRING, occurrences BIGINT")
    return top_n_per_group(counts, "hour_start", "occurrences", "text", k).select(
        "hour_start", "rn", "text", "occurrences")


# -- hourly counts with a lateness bound ---------------------------------------------

def run_hourly_language_counts(spark: SparkSession, source: str, work: str, lateness: str = "2 hours",
                               trigger=AVAILABLE_NOW):
    """Hourly posts per language, each hour emitted once when final; late rows aside.

    A row is late when it was received more than ``lateness`` after its post time, or
    its post time is unreadable; late rows go to ``<work>/late_rows``. On-time rows
    are counted per (UTC hour, lang) under a watermark of ``lateness`` on the post
    time, so each hour is written to ``<work>/hourly_language_counts`` once, when no
    on-time row can still reach it, and its state is then dropped. Because the stream
    arrives in receive order, no on-time row is ever behind the watermark.
    """
    t = read_stream(spark, source).select(
        "tweet_id", "lang", "received_at", parse_created_at(F.col("created_at")).alias("ts"))
    late = F.col("ts").isNull() | (
        F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {lateness}"))
    late_rows = t.where(late)
    late_q = _start(
        late_rows.writeStream.format("parquet").option("path", _folder(work, "late_rows")),
        work, "late_rows", trigger)
    hourly = (
        t.where(~late).withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 hour").alias("window"), "lang")
        .agg(F.count(F.lit(1)).alias("post_count"))
    )
    hourly_q = _start(
        hourly.writeStream.outputMode("append").format("parquet")
        .option("path", _folder(work, "hourly_language_counts")),
        work, "hourly_language_counts", trigger)
    return late_q, hourly_q


def hourly_language_counts(spark: SparkSession, work: str, include_open: bool = True) -> DataFrame:
    """Final hours as written, plus (``include_open``) the hours still open in state.

    Open hours are read from the stopped query's state with Spark's state-store reader;
    they are exactly the hours the watermark has not yet closed.
    """
    schema = "hour_start TIMESTAMP, lang STRING, post_count BIGINT"
    out = spark.createDataFrame([], schema)
    try:
        final = spark.read.parquet(_folder(work, "hourly_language_counts"))
        out = out.unionByName(final.select(F.col("window.start").alias("hour_start"), "lang", "post_count"))
    except AnalysisException:  # no hour closed yet
        pass
    if include_open:
        try:
            state = spark.read.format("statestore").load(_folder(work, "checkpoints/hourly_language_counts"))
        except AnalysisException as e:
            if not (e.getCondition() or "").startswith("STDS_"):
                raise
            return out  # the query has not committed any state yet
        # The state value is the count's aggregation buffer, a struct of one field.
        buffer = state.select("key", "value.*").toDF("key", "post_count")
        out = out.unionByName(buffer.select(
            F.col("key.window.start").alias("hour_start"), F.col("key.lang").alias("lang"),
            F.col("post_count").cast("long").alias("post_count")))
    return out


def late_rows(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(_folder(work, "late_rows"))


# -- sessions ------------------------------------------------------------------------

def run_session_posts(spark: SparkSession, source: str, work: str, dedup_horizon: str = "3 days",
                      trigger=AVAILABLE_NOW):
    """Append each author's dated posts to ``<work>/session_posts``.

    Repeated deliveries (same author, post and post time) within ``dedup_horizon`` of
    receive time are dropped in the stream with bounded state; later repeats are
    removed when sessions are built.
    """
    posts = (
        read_stream(spark, source)
        .where(F.col("user.id").isNotNull())
        .select(F.col("user.id").alias("user_id"), "tweet_id", "received_at",
                parse_created_at(F.col("created_at")).alias("ts"))
        .where(F.col("ts").isNotNull())
        .withWatermark("received_at", dedup_horizon)
        .dropDuplicatesWithinWatermark(["user_id", "tweet_id", "ts"])
    )
    writer = posts.writeStream.format("parquet").option("path", _folder(work, "session_posts"))
    return _start(writer, work, "session_posts", trigger)


def author_sessions(spark: SparkSession, work: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions over every post the stream has delivered, each post counted once."""
    posts = spark.read.parquet(_folder(work, "session_posts"))
    return sessions_from_posts(posts.select("user_id", "tweet_id", "ts"), gap_minutes)


# -- landed JSON lines ---------------------------------------------------------------

class _IngestBatch:
    """Splits a micro-batch of landed lines into posts and quarantined lines."""

    def __init__(self, work: str):
        self.posts = BatchLog(_folder(work, "landed_posts"))
        self.quarantine = BatchLog(_folder(work, "quarantine"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).where(F.col("kind") != BLANK).persist()
        self.quarantine(
            parsed.where(F.col("kind").isin(MALFORMED, MISTYPED)).select(
                "line_id", "source_file", "line_no", F.col("kind").alias("reason"), "value"),
            batch_id)
        self.posts(
            parsed.where(F.col("kind") == POST).select(
                F.col("j.id").alias("tweet_id"), "line_id", F.col("j.lang").alias("lang"),
                F.col("j.user.id").alias("user_id"),
                F.col("j.timestamp_ms").try_cast("long").alias("timestamp_ms")),
            batch_id)
        parsed.unpersist()


def run_ingest_lines(spark: SparkSession, source: str, work: str, trigger=AVAILABLE_NOW):
    """Ingest landed lines: good posts to ``<work>/landed_posts``, bad lines to quarantine."""
    writer = read_stream(spark, source).writeStream.foreachBatch(_IngestBatch(work))
    return _start(writer, work, "ingest_lines", trigger)


def ingested_posts(spark: SparkSession, work: str) -> DataFrame:
    """One row per post id: the line delivered last (greatest timestamp_ms), ties to
    the smallest line_id: ``tweet_id, line_id, lang, user_id``."""
    log = read_log(spark, _folder(work, "landed_posts"))
    if log is None:
        return spark.createDataFrame([], "tweet_id BIGINT, line_id BIGINT, lang STRING, user_id BIGINT")
    order = F.struct(F.col("timestamp_ms").isNotNull(), "timestamp_ms", -F.col("line_id"))
    best = F.max_by(F.struct("line_id", "lang", "user_id"), order).alias("v")
    return log.groupBy("tweet_id").agg(best).select("tweet_id", "v.line_id", "v.lang", "v.user_id")
