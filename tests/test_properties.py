"""Plan shape, session independence and algebraic properties of the analyses."""

import contextlib
import io
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from postlens.operators import analyses, hashtags, relations, series
from postlens.sources import read_tweets
from tests.compare import spark_rows
from tests.conftest import sf_dir

TEN = [
    analyses.top_languages, analyses.top_countries, analyses.top_hashtags,
    analyses.top_hashtag_by_country, analyses.verified_split, analyses.verified_by_country,
    analyses.verified_followers_by_language, analyses.top_mentions,
    analyses.top_language_by_country, analyses.users_per_year,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tweets(spark):
    return read_tweets(spark, sf_dir("sf0.01"))


def test_plans_stay_in_the_jvm(tweets):
    for analysis in TEN:
        text = plan_text(analysis(tweets))
        for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
            assert python_node not in text, analysis.__name__


def test_plan_shapes(tweets):
    assert "TakeOrderedAndProject" in plan_text(analyses.top_hashtags(tweets))
    assert "WindowGroupLimit" in plan_text(analyses.top_hashtag_by_country(tweets))
    split = plan_text(analyses.verified_split(tweets))
    assert len(re.findall(r"^\(\d+\) Scan parquet", split, flags=re.M)) == 1
    assert "ReadSchema: struct<lang:string>" in plan_text(analyses.top_languages(tweets))
    q7 = plan_text(analyses.verified_followers_by_language(tweets))
    assert "EqualTo(user.verified,true)" in q7


def test_year_ignores_session_zone_and_ansi(spark, tweets):
    base = spark_rows(analyses.users_per_year(tweets))
    chicago = spark_rows(analyses.users_per_year(tweets, "America/Chicago"))
    zone, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert spark_rows(analyses.users_per_year(tweets)) == base
        assert spark_rows(analyses.users_per_year(tweets, "America/Chicago")) == chicago
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_results_survive_repartitioning(tweets):
    shuffled = tweets.repartition(13)
    for analysis in TEN:
        a = sorted(spark_rows(analysis(tweets)), key=repr)
        b = sorted(spark_rows(analysis(shuffled)), key=repr)
        assert a == b, analysis.__name__


def test_doubling_doubles_counts_and_keeps_winners(tweets):
    doubled = tweets.unionByName(tweets)
    once = {r[0]: r[1] for r in analyses.top_languages(tweets).collect()}
    twice = {r[0]: r[1] for r in analyses.top_languages(doubled).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}
    a = {r.country: (r.text, 2 * r.hashtags_count) for r in analyses.top_hashtag_by_country(tweets).collect()}
    b = {r.country: (r.text, r.hashtags_count) for r in analyses.top_hashtag_by_country(doubled).collect()}
    assert a == b
    m1 = dict(analyses.verified_followers_by_language(tweets).collect())
    m2 = dict(analyses.verified_followers_by_language(doubled).collect())
    assert set(m1) == set(m2)
    assert all((m1[k] is None and m2[k] is None) or abs(m1[k] - m2[k]) < 1e-6 * max(1, abs(m1[k])) for k in m1)


def test_laws_between_results(tweets):
    pairs = relations.country_hashtag_counts(tweets).agg(F.sum("hashtags_count")).first()[0]
    tagged = relations.country_hashtags(tweets).where(F.col("text").isNotNull()).count()
    assert pairs == tagged
    verified = dict(analyses.verified_split(tweets).collect())["verified"]
    by_country = analyses.verified_by_country(tweets).agg(F.sum("verified_count")).first()[0]
    assert by_country <= verified
    shares = series.pie_shares(analyses.top_hashtags(tweets), "text", "hashtags_count")
    assert abs(shares.agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def _fold(s):
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).lower().strip() or None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_folded_hashtags_brute_force(spark, sf):
    t = read_tweets(spark, sf_dir(sf))
    counts = {}
    for (text,) in relations.hashtag_occurrences(t).collect():
        tag = _fold(text)
        if tag is not None:
            counts[tag] = counts.get(tag, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [tuple(r) for r in hashtags.top_hashtags_folded(t).collect()] == want


def test_folding_rules():
    # Made-up tag spellings: case, composed and decomposed accents, width forms.
    assert _fold("Spark") == _fold("SPARK") == "spark"
    assert _fold("Café") == _fold("Café")
    assert _fold("Ｓｐａｒｋ") == "spark"
    assert _fold("   ") is None


def test_empty_input(spark, tweets):
    empty = tweets.limit(0)
    for analysis in TEN:
        rows = analysis(empty).collect()
        if analysis is analyses.verified_split:
            assert sorted(map(tuple, rows)) == [("unverified", 0), ("verified", 0)]
        else:
            assert rows == [], analysis.__name__


def test_sparse_input_keeps_zero_null_groups(tweets):
    untagged = tweets.withColumn("place", F.lit(None).cast(tweets.schema["place"].dataType))
    assert [tuple(r) for r in analyses.top_countries(untagged).collect()] == [(None, 0)]
    assert analyses.top_hashtag_by_country(untagged).count() == 0
    no_lang = tweets.withColumn("lang", F.lit(None).cast("string"))
    assert [tuple(r) for r in analyses.top_languages(no_lang).collect()] == [(None, 0)]
    winners = analyses.top_language_by_country(no_lang).collect()
    assert winners and all(r.lang is None and r.lang_count == 0 for r in winners)


def test_report_over_blank_lines(spark):
    import tempfile

    from postlens.plans import report

    lines = spark.createDataFrame([("",), ("  ",)], "value STRING")
    manifest = report.run_report(spark, lines, tempfile.mkdtemp(prefix="report-")).collect()
    counts = {r.analysis: r.row_count for r in manifest}
    assert counts["verified_split"] == 2
    assert all(n == 0 for name, n in counts.items() if name != "verified_split")


def test_other_operators_survive_repartitioning(spark):
    from postlens.operators import authors, mentions, rollups, sketches

    t = read_tweets(spark, sf_dir("odd"))
    shuffled = t.repartition(11)
    operators = [
        authors.dedup_posts, authors.author_latest_profile, authors.most_active_authors,
        authors.distinct_authors_per_year, authors.author_sessions,
        hashtags.hashtag_first_seen, hashtags.hashtag_daily_growth, hashtags.country_hashtag_lift,
        mentions.mention_edges, mentions.top_mentioned_accounts, mentions.retweet_cascades,
        rollups.language_country_rollup, rollups.country_posting_hours,
        sketches.median_followers_verified_by_language, sketches.sample_posts_by_language,
    ]
    for op in operators:
        a = sorted(spark_rows(op(t)), key=repr)
        b = sorted(spark_rows(op(shuffled)), key=repr)
        assert a == b, op.__name__
