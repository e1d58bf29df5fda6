"""Nightly loads into standing tables against one pass over all deliveries."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from postlens.operators.authors import author_profiles, dedup_posts
from postlens.plans.archive import lang_counts
from postlens.plans.nightly import StandingArchive, load_by_day
from postlens.sources import read_tweets
from tests.conftest import sf_dir

REPORT_SQL = """
WITH t AS (SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS d, t."user".id AS author FROM tweets t),
posts AS (SELECT tweet_id, min(d) AS first FROM t GROUP BY 1),
authors AS (SELECT author, min(d) AS first FROM t WHERE author IS NOT NULL GROUP BY 1)
SELECT d AS load_date, count(*) AS deliveries,
       count(DISTINCT tweet_id) FILTER (first = d) AS new_posts,
       count(DISTINCT tweet_id) FILTER (first < d) AS repeated_posts,
       (SELECT count(*) FROM authors WHERE authors.first = d) AS new_authors,
       (SELECT count(*) FROM posts WHERE posts.first <= d) AS archive_posts
FROM t JOIN posts USING (tweet_id) GROUP BY d
"""


def rows(df, *columns):
    return sorted(map(repr, df.select(*columns).collect()))


def check(archive, t):
    posts = dedup_posts(t)
    held = archive.posts().withColumn("user_id", F.col("user.id"))
    assert rows(held, *posts.columns) == rows(posts, *posts.columns)
    assert set(t.columns) <= set(held.columns)
    profile = ("user_id", "last_tweet_id", "last_received_at", "post_count")
    assert rows(archive.authors(), *profile) == rows(author_profiles(t), *profile)
    assert rows(archive.lang_counts(), "lang", "post_count") == rows(lang_counts(t), "lang", "post_count")


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_loads_day_by_day_equal_one_pass(spark, duck, tmp_path, table):
    t = read_tweets(spark, sf_dir(table))
    archive = StandingArchive(spark, str(tmp_path))
    report = load_by_day(archive, t)
    found = sorted(tuple(r) for r in report.collect())
    assert found == sorted(duck(table).execute(REPORT_SQL).fetchall())
    check(archive, t)
    load_by_day(archive, t)  # everything again: nothing changes
    assert sorted(tuple(r) for r in archive.log().select(*report.columns).collect()) == found
    check(archive, t)


def test_a_load_stopped_half_way_is_finished(spark, tmp_path, monkeypatch):
    t = read_tweets(spark, sf_dir("sf0.001"))
    archive = StandingArchive(spark, str(tmp_path))
    half, rest = (t.where(F.pmod(F.xxhash64("tweet_id"), F.lit(2)) == k) for k in (0, 1))
    archive.load(date(2021, 3, 1), half)
    before = rows(archive.posts(), "tweet_id", "deliveries")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr("postlens.plans.nightly.lang_counts", stop)
        with pytest.raises(RuntimeError):
            archive.load(date(2021, 3, 2), rest)
    assert rows(archive.posts(), "tweet_id", "deliveries") == before
    archive.load(date(2021, 3, 2), rest)
    archive.load(date(2021, 3, 3), t.limit(0))
    check(archive, t)


def test_a_load_writes_only_the_posts_it_brings(spark, tmp_path):
    """Made-up posts: a second load brings one of a thousand again, and a new one beside it."""
    layout = ("tweet_id long, created_at string, received_at timestamp, text string, lang string, retweeted_id long, "
              "place struct<id: string>, user struct<id: long, screen_name: string, verified: boolean, followers_count: long>, "
              "entities struct<hashtags: array<string>>")

    def posts(ids, day):
        rows = [(k, "", datetime(2021, 3, day), f"text {day}", "en", None, None, (k, "a", False, 1), None) for k in ids]
        return spark.createDataFrame(rows, layout)

    archive = StandingArchive(spark, str(tmp_path))
    archive.load(date(2021, 3, 1), posts(range(1000), 1))
    archive.load(date(2021, 3, 2), posts([7, 1000], 2))
    (folder,) = tmp_path.glob("loads/2021-03-02-*")
    assert spark.read.parquet(f"{folder}/posts").count() == 2
    assert rows(archive.posts().where("tweet_id IN (6, 7, 1000)"), "tweet_id", "text", "deliveries") == [
        "Row(tweet_id=1000, text='text 2', deliveries=1)", "Row(tweet_id=6, text='text 1', deliveries=1)",
        "Row(tweet_id=7, text='text 2', deliveries=2)"]
    assert archive.posts().count() == 1001
