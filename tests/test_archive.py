"""Archive upkeep against a plain-Python replay of the same rows and lines."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators.analyses import top_languages
from postlens.operators.authors import author_profiles, merge_author_profiles
from postlens.plans import archive
from postlens.sources import read_tweet_json, read_tweets
from tests.conftest import sf_dir
from tests.test_landing import expected_line

SFS = ["sf0.01", "odd"]


def landed(spark, sf):
    """(good post lines as dicts, deleted ids) read in plain Python."""
    posts, deleted = [], set()
    for r in read_tweet_json(spark, sf_dir(sf)).collect():
        if not r.value.strip():
            continue
        row, reason = expected_line(r.line_id, r.value)
        if reason:
            continue
        doc = json.loads(r.value)
        if isinstance(doc.get("delete"), dict):
            sid = (doc["delete"].get("status") or {}).get("id")
            if isinstance(sid, int):
                deleted.add(sid)
        elif doc.get("limit") is None and row[1] is not None:
            posts.append((r.line_id, doc, row))
    return posts, deleted


def _micros(ts):
    import datetime as dt
    return int((ts.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
               / dt.timedelta(microseconds=1))


@pytest.mark.parametrize("sf", SFS)
def test_upsert(spark, sf):
    posts, deleted = landed(spark, sf)
    best = {}

    def offer(tid, micros, followers, source):
        key = (micros if micros is not None else -2**63, source == "landing",
               followers is not None, followers if followers is not None else 0)
        if tid not in best or key > best[tid][0]:
            best[tid] = (key, micros, followers, source)

    t = read_tweets(spark, sf_dir(sf)).select("tweet_id", "received_at", "user.followers_count")
    for r in t.collect():
        offer(r.tweet_id, _micros(r.received_at), r.followers_count, "archive")
    for _, doc, row in posts:
        ms = doc.get("timestamp_ms")
        micros = int(ms) * 1000 if isinstance(ms, str) and ms.strip().lstrip("-").isdigit() else None
        offer(row[1], micros, row[7], "landing")
    want = sorted((k, v[1], v[2], v[3]) for k, v in best.items() if k not in deleted)
    got = jobs.tweet_archive_upsert(spark, sf_dir(sf))
    rows = sorted((r.tweet_id, _micros(r.received_at) if r.received_at else None,
                   r.followers_count, r.source) for r in got.collect())
    assert rows == want


@pytest.mark.parametrize("sf", SFS)
def test_merged_archive_serves_as_an_archive(spark, sf):
    t, lines = read_tweets(spark, sf_dir(sf)), read_tweet_json(spark, sf_dir(sf))
    merged = archive.upsert_archive(spark, t, lines, tempfile.mkdtemp(prefix="archive-") + "/new")
    assert merged.drop("source").schema == t.schema
    again = archive.merge_batch(merged, lines)
    assert again.exceptAll(merged).count() == merged.exceptAll(again).count() == 0
    want = {}
    for r in merged.select("lang").where("lang IS NOT NULL").collect():
        want[r.lang] = want.get(r.lang, 0) + 1
    top = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [tuple(r) for r in top_languages(merged).collect()] == top
    landed_rows = {r.tweet_id: r for r in merged.where("source = 'landing'").collect()}
    docs = {}
    for _, doc, _ in landed(spark, sf)[0]:
        docs.setdefault(doc["id"], []).append(doc)
    assert landed_rows
    for post, row in landed_rows.items():
        assert any(row.text == d.get("text") and row.created_at == d.get("created_at") for d in docs[post])


@pytest.mark.parametrize("sf", SFS)
def test_deletion_compliance(spark, sf):
    _, deleted = landed(spark, sf)
    t = read_tweets(spark, sf_dir(sf))
    want = sorted((r.tweet_id, r.received_at) for r in t.collect() if r.tweet_id not in deleted)
    got = jobs.deletion_compliance(spark, sf_dir(sf))
    assert sorted(map(tuple, got.collect())) == want
    again = archive.purge_deleted(got, read_tweet_json(spark, sf_dir(sf)))
    assert again.count() == len(want)


@pytest.mark.parametrize("sf", SFS)
def test_incremental_counts(spark, sf):
    posts, _ = landed(spark, sf)
    want = {}
    for (lang,) in read_tweets(spark, sf_dir(sf)).select("lang").collect():
        want[lang] = want.get(lang, 0) + 1
    for _, doc, row in posts:
        want[row[3]] = want.get(row[3], 0) + 1
    got = dict(jobs.incremental_language_counts(spark, sf_dir(sf)).collect())
    assert got == want


def test_count_table_versions(spark):
    table = archive.CountTable(spark, tempfile.mkdtemp(prefix="counts-"))
    one = spark.createDataFrame([("en", 2), (None, 1)], "lang STRING, post_count BIGINT")
    table.apply("a", one)
    table.apply("b", one)
    table.apply("a", one)
    assert dict(table.read().collect()) == {"en": 4, None: 2}
    assert table.applied() == {"a": 0, "b": 1}
    assert table.read().where(F.col("lang").isNull()).count() == 1


def test_author_profiles_merge_in_any_order(spark):
    t = read_tweets(spark, sf_dir("sf0.001"))
    halves = [t.where("tweet_id % 2 = 0 OR tweet_id % 3 = 0"), t.where("tweet_id % 2 = 1")]  # overlapping
    want = sorted(map(tuple, author_profiles(t).drop("screen_name", "verified", "followers_count").collect()))
    for first, second in (halves, halves[::-1]):
        once = merge_author_profiles(author_profiles(first), second, first)
        twice = merge_author_profiles(once, first, t)
        for merged in (once, twice):
            kept = merged.drop("screen_name", "verified", "followers_count")
            assert sorted(map(tuple, kept.collect())) == want


def test_good_lines_are_written_beside_the_quarantine(spark):
    lines = read_tweet_json(spark, sf_dir("odd"))
    bad = jobs.corrupt_line_quarantine(spark, sf_dir("odd"))
    good = spark.read.parquet(bad.inputFiles()[0].rsplit("/", 2)[0] + "/good")
    quarantined = {r.line_id for r in bad.collect()}
    rest = [tuple(r) for r in lines.collect() if r.value and r.value.strip() and r.line_id not in quarantined]
    assert sorted(map(tuple, good.collect())) == sorted(rest)
