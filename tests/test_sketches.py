"""Estimates stay within their stated error of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import sketches
from postlens.sources import read_tweets
from tests.compare import assert_same
from tests.conftest import sf_dir

SFS = ["sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("sf", SFS)
def test_exact_median(spark, duck, sf):
    assert_same(jobs.median_followers_verified_by_language(spark, sf_dir(sf)),
                duck(sf).sql(sketches.MEDIAN_FOLLOWERS_VERIFIED_BY_LANGUAGE_SQL).df())


def test_exact_median_small_groups(spark):
    rows = [("a", 1), ("a", 3), ("b", 5), ("c", 2), ("c", 2), ("c", 9), ("c", 4), (None, 7), (None, 8)]
    df = spark.createDataFrame(rows, "g STRING, v BIGINT")
    got = {r[0]: r[1] for r in sketches.exact_median(df, "g", "v", "m").collect()}
    assert got == {"a": 2.0, "b": 5.0, "c": 3.0, None: 7.5}


@pytest.mark.parametrize("sf", SFS)
def test_distinct_estimates_within_five_percent(spark, duck, sf):
    exact = dict(duck(sf).sql(sketches.EXACT_DISTINCT_AUTHORS_BY_COUNTRY_SQL).fetchall())
    got = dict(jobs.approx_distinct_authors_by_country(spark, sf_dir(sf)).collect())
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
    exact = dict(duck(sf).sql(sketches.EXACT_DISTINCT_HASHTAGS_PER_DAY_SQL).fetchall())
    got = dict(jobs.approx_distinct_hashtags_per_day(spark, sf_dir(sf)).collect())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("sf", SFS)
def test_approx_top_hashtags_bounds(spark, duck, sf):
    exact = dict(duck(sf).sql(sketches.EXACT_HASHTAG_COUNTS_SQL).fetchall())
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = dict(jobs.approx_top_hashtags(spark, sf_dir(sf)).collect())
    assert len(got) == min(10, len(exact))
    for text, n in got.items():
        assert abs(n - exact[text]) <= 0.001 * total
        assert exact[text] >= tenth - 0.002 * total
    for text, n in exact.items():
        if n > tenth + 0.002 * total:
            assert text in got


@pytest.mark.parametrize("sf", SFS)
def test_quantile_rank_error(spark, sf):
    t = read_tweets(spark, sf_dir(sf)).where(F.col("user.followers_count").isNotNull())
    values = {}
    for lang, v in t.select("lang", "user.followers_count").collect():
        values.setdefault(lang, []).append(v)
    got = {r[0]: r[1:] for r in jobs.approx_follower_quantiles_by_language(spark, sf_dir(sf)).collect()}
    assert set(got) == set(values)
    for lang, vs in values.items():
        n = len(vs)
        for q, est in zip((0.5, 0.9, 0.99), got[lang]):
            assert est in vs
            assert sum(1 for v in vs if v < est) <= q * n + 0.01 * n
            assert sum(1 for v in vs if v <= est) >= q * n - 0.01 * n


@pytest.mark.parametrize("sf", SFS)
def test_stratified_sample(spark, sf):
    t = read_tweets(spark, sf_dir(sf))
    posts = dict(t.groupBy("tweet_id").agg(F.max_by("lang", "received_at")).collect())
    sample = jobs.sample_posts_by_language(spark, sf_dir(sf)).collect()
    ids = [r.tweet_id for r in sample]
    assert len(ids) == len(set(ids)) and set(ids) <= set(posts)
    per_lang = {}
    for lang in posts.values():
        per_lang[lang] = per_lang.get(lang, 0) + 1
    got = {}
    for r in sample:
        got[r.lang] = got.get(r.lang, 0) + 1
    for lang, n in per_lang.items():
        assert abs(got.get(lang, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, lang
    again = sorted(r.tweet_id for r in jobs.sample_posts_by_language(spark, sf_dir(sf)).collect())
    assert again == sorted(ids)


def test_exact_median_across_buckets(spark):
    import random
    import statistics

    rng = random.Random(5)
    # Made-up values spread over many magnitudes, negatives and heavy repeats.
    rows = [("wide", rng.choice([0, 1, 7, 10**6]) if rng.random() < 0.3 else int(10 ** rng.uniform(0, 9)))
            for _ in range(3001)]
    rows += [("neg", v) for v in (-5, -3, -3, 2, 8, 10**12)]
    rows += [(None, v) for v in (4, 4, 4, 5)]
    df = spark.createDataFrame(rows, "g STRING, v BIGINT")
    got = dict(sketches.exact_median(df, "g", "v", "m").collect())
    want = {}
    for g in {r[0] for r in rows}:
        want[g] = float(statistics.median([v for k, v in rows if k == g]))
    assert got == want
