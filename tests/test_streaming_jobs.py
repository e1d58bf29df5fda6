"""Stream jobs over small hand-made archives, with a stop and a restart between batches."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from postlens.streaming import jobs as streams
from postlens.streaming.sinks import BatchLog, latest_per_key, read_log

SCHEMA = (
    "tweet_id BIGINT, created_at STRING, received_at TIMESTAMP, lang STRING, "
    "user STRUCT<id: BIGINT, verified: BOOLEAN>, place STRUCT<country: STRING>, "
    "entities STRUCT<hashtags: ARRAY<STRUCT<text: STRING>>>"
)


def post(tid, created, received, lang, uid=1, verified=None, country=None, tags=()):
    # Made-up posts; created_at uses the collector's text layout.
    c = dt.datetime(2021, 3, 1, *created)
    r = dt.datetime(2021, 3, 1, *received)
    text = c.strftime("Mon Mar %d %H:%M:%S +0000 %Y")
    return (tid, text, r, lang, (uid, verified), (country,) if country else None,
            ([(t,) for t in tags],))


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_counts_survive_a_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{work}/landing"
    first = [post(1, (0, 5), (0, 6), "en", verified=True, country="X", tags=("a", "a")),
             post(2, (0, 7), (0, 8), None, verified=False, country="X", tags=("b",))]
    second = [post(3, (1, 0), (1, 1), "en", verified=None, country="Y", tags=("b",)),
              post(1, (0, 5), (1, 2), "en", verified=True, country="X", tags=("a", "a"))]
    land(spark, first, source)
    streams.run_language_counts(spark, source, work)
    streams.run_verified_split(spark, source, work)
    streams.run_country_hashtag_counts(spark, source, work)
    assert streams.compact_logs(spark, work)["language_counts"] == 0
    land(spark, second, source)
    streams.run_language_counts(spark, source, work)
    streams.run_verified_split(spark, source, work)
    streams.run_country_hashtag_counts(spark, source, work)
    streams.run_language_counts(spark, source, work)  # nothing new: no change
    assert dict(streams.language_counts(spark, work).collect()) == {"en": 3, None: 1}
    assert dict(streams.verified_split(spark, work).collect()) == {"verified": 2, "unverified": 1}
    leaders = {r.country: (r.text, r.hashtags_count) for r in streams.top_hashtag_by_country(spark, work).collect()}
    assert leaders == {"X": ("a", 4), "Y": ("b", 1)}
    streams.compact_logs(spark, work)  # a second snapshot changes no result
    assert dict(streams.language_counts(spark, work).collect()) == {"en": 3, None: 1}
    assert dict(streams.verified_split(spark, work).collect()) == {"verified": 2, "unverified": 1}


def test_hourly_counts_side_late_rows_and_read_open_hours(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{work}/landing"
    land(spark, [post(1, (0, 10), (0, 11), "en"), post(2, (0, 20), (0, 25), "es")], source)
    land(spark, [post(3, (0, 30), (3, 0), "en"),  # received 2.5 hours late
                 post(4, (4, 0), (4, 1), "en")], source)
    land(spark, [post(5, (4, 30), (4, 31), "en")], source)
    streams.run_hourly_language_counts(spark, source, work)
    got = {(r.hour_start.hour, r.lang): r.post_count
           for r in streams.hourly_language_counts(spark, work).collect()}
    assert got == {(0, "en"): 1, (0, "es"): 1, (4, "en"): 2}
    final = {(r.hour_start.hour, r.lang) for r in streams.hourly_language_counts(
        spark, work, include_open=False).collect()}
    assert final == {(0, "en"), (0, "es")}
    assert [r.tweet_id for r in streams.late_rows(spark, work).collect()] == [3]


def test_batch_log_replay_overwrites(spark):
    folder = tempfile.mkdtemp(prefix="log-")
    sink = BatchLog(folder)
    df = spark.createDataFrame([("en", 1)], "lang STRING, n BIGINT")
    sink(df, 0)
    sink(df.withColumn("n", F.lit(2).cast("long")), 1)
    sink(df.withColumn("n", F.lit(2).cast("long")), 1)  # a replayed batch
    log = read_log(spark, folder)
    assert log.count() == 2
    assert dict(latest_per_key(log, ["lang"]).collect()) == {"en": 2}


def test_empty_verified_split_has_two_zero_rows(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    assert dict(streams.verified_split(spark, work).collect()) == {"verified": 0, "unverified": 0}
