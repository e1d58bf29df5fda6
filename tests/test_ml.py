"""Models: held-out quality and output shape."""

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.ml import countries, language
from postlens.sources import read_tweets
from tests.conftest import sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_language_classifier(spark, sf):
    t = read_tweets(spark, sf_dir(sf))
    posts = language.posts_with_text(t)
    got = jobs.language_classifier(spark, sf_dir(sf))
    rows = got.collect()
    ids = [r.tweet_id for r in rows]
    assert len(ids) == len(set(ids))
    want_ids = {r.tweet_id for r in posts.where(F.col("lang").isNull() | (F.col("lang") != "und")).collect()}
    assert set(ids) == want_ids
    assert {r.predicted_lang for r in rows} <= set(language.LANGUAGES)
    truth = {r.tweet_id: r.lang for r in posts.collect()}
    held = [(truth[r.tweet_id], r.predicted_lang) for r in rows
            if r.tweet_id % 10 == 0 and truth[r.tweet_id] in language.LANGUAGES]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)


def test_verified_author_scores(spark, tmp_path):
    from postlens.ml import authors

    t = read_tweets(spark, sf_dir("sf0.01"))
    scores = authors.score_authors(t, str(tmp_path / "model"), str(tmp_path / "auc"))
    rows = scores.collect()
    ids = [r.user_id for r in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r[0] for r in t.where(F.col("user.id").isNotNull()).select("user.id").distinct().collect()}
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    auc = spark.read.parquet(str(tmp_path / "auc")).first()[0]
    assert auc > 0.7


def test_hashtag_topics_cover_every_tag(spark, duck):
    from postlens.operators import sketches

    got = {r.text: (r.topic, r.occurrences) for r in jobs.hashtag_topic_clusters(spark, sf_dir("odd")).collect()}
    exact = dict(duck("odd").sql(sketches.EXACT_HASHTAG_COUNTS_SQL).fetchall())
    assert set(got) == set(exact)
    assert all(0 <= topic < 8 and n == exact[text] for text, (topic, n) in got.items())


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_countries_of_untagged_posts(spark, tmp_path, table):
    t = read_tweets(spark, sf_dir(table))
    found = {r.tweet_id: r.predicted_country for r in countries.country_for_untagged_posts(spark, t, str(tmp_path)).collect()}
    country = {r.tweet_id: r.country for r in t.groupBy("tweet_id").agg(F.max("place.country").alias("country")).collect()}
    assert found.keys() == {k for k, c in country.items() if c is None or k % 10 == 0}
    assert set(found.values()) <= {c for k, c in country.items() if c is not None and k % 10}
    held = [(c, found[k]) for k, c in country.items() if c is not None and k % 10 == 0]
    accuracy = spark.read.parquet(str(tmp_path / "accuracy")).first()
    assert accuracy.posts == len(held) and abs(accuracy.accuracy - sum(a == b for a, b in held) / len(held)) < 1e-9
    assert accuracy.accuracy >= 0.8 or len(held) < 300


def test_grams_stay_within_their_text():
    found = list(language.grams(["abc", "", "ab", "c"]))
    assert [owner.tolist() for owner, _ in found] == [[0, 0, 0, 2, 2, 3], [0, 0, 2], [0]]
    assert found[1][1][0] == found[1][1][2] != found[1][1][1]  # "ab", "ab" and "bc"
