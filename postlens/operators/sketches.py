"""Approximate counts, quantiles, an exact median and a stratified sample.

The sketches are Spark's built-in aggregate functions: partial sketches are built in
each task and merged after the shuffle, so memory per group is fixed by the sketch
size, not by the data volume, and a hot group never needs one task to hold its rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.dates import parse_created_at, utc_date
from postlens.operators.analyses import duck_created_at
from postlens.operators.authors import latest_delivery_lang

# Relative standard deviation of the HyperLogLog++ distinct counts (1%).
DISTINCT_RSD = 0.01
# Items tracked by the frequent-items sketch; its count error is a small multiple of
# (total occurrences / tracked items), here well under 0.1% of the total.
TOP_K_TRACKED = 10000
# Accuracy of percentile_approx: the rank error is at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10000


def _tags(t: DataFrame) -> DataFrame:
    return t.select(F.explode(F.col("entities.hashtags.text")).alias("text")).where(
        F.col("text").isNotNull() & (F.col("text") != ""))


def approx_distinct_authors_by_country(t: DataFrame) -> DataFrame:
    """Estimated distinct authors per non-null country: ``country, approx_authors``."""
    return (
        t.where(F.col("place.country").isNotNull() & F.col("user.id").isNotNull())
        .groupBy(F.col("place.country").alias("country"))
        .agg(F.approx_count_distinct("user.id", DISTINCT_RSD).alias("approx_authors"))
    )


def approx_top_hashtags(t: DataFrame, k: int = 10) -> DataFrame:
    """The k most used hashtags from a frequent-items sketch: ``text, approx_count``."""
    top = _tags(t).agg(F.expr(f"approx_top_k(text, {k}, {TOP_K_TRACKED})").alias("top"))
    return (
        top.select(F.explode("top").alias("e"))
        .select(F.col("e.item").alias("text"), F.col("e.count").cast("long").alias("approx_count"))
        .orderBy(F.col("approx_count").desc(), F.col("text").asc())
    )


def approx_follower_quantiles_by_language(t: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of follower counts per language (null a group)."""
    q = F.percentile_approx("user.followers_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        t.where(F.col("user.followers_count").isNotNull())
        .groupBy("lang").agg(q.alias("q"))
        .select("lang", *(F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))))
    )


def _covers(pos, upto: str = "upto", count: str = "c"):
    """A run of ``count`` values ending at running count ``upto`` covers 0-based
    positions upto - count .. upto - 1."""
    return (F.col(upto) - F.col(count) <= pos) & (pos <= F.col(upto) - 1)


def _log_bucket(v):
    """A bucket number that never decreases as the integer ``v`` grows; buckets are
    about 1% wide on a log scale, so there are at most a few thousand of them."""
    x = v.cast("double")
    up = F.floor(F.log2(F.lit(1.0) + x) * 64)
    down = -F.floor(F.log2(F.lit(1.0) - x) * 64) - 1
    return F.when(v >= 0, up).otherwise(down).cast("long")


def exact_median(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Exact median of the integer ``value`` per ``group`` (null a group); the mean of
    the two middle values when the group size is even.

    Two passes keep every window small however large a group is. Values are counted
    per (group, value) and the counts summed into logarithmic buckets; a running count
    over a group's buckets (a few thousand rows at most) finds the one or two buckets
    that hold the middle positions. Only the distinct values of those buckets are then
    ranked, starting from the count of everything below the bucket.
    """
    counts = (
        df.groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
        .withColumn("b", _log_bucket(F.col(value)))
    )
    by_bucket = Window.partitionBy(group).orderBy("b")
    buckets = (
        counts.groupBy(group, "b").agg(F.sum("c").alias("bc"))
        .withColumn("bupto", F.sum("bc").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("n", F.sum("bc").over(Window.partitionBy(group)))
    )
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.floor(F.col("n") / 2)
    chosen = buckets.where(_covers(lo, "bupto", "bc") | _covers(hi, "bupto", "bc")).select(
        F.col(group).alias("_g"), F.col("b").alias("_b"), "bupto", "bc", "n")
    # Null-safe on the group: a null group is a group of its own.
    matched = counts.join(
        chosen, F.col(group).eqNullSafe(F.col("_g")) & (F.col("b") == F.col("_b"))
    ).drop("_g", "_b")
    in_bucket = Window.partitionBy(group, "b").orderBy(value)
    ranked = matched.withColumn(
        "upto",
        F.col("bupto") - F.col("bc")
        + F.sum("c").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return (
        ranked.where(_covers(lo) | _covers(hi))
        .groupBy(group)
        .agg(
            F.max(F.when(_covers(lo), F.col(value))).alias("lo"),
            F.max(F.when(_covers(hi), F.col(value))).alias("hi"),
        )
        .select(group, ((F.col("lo") + F.col("hi")) / 2).cast("double").alias(name))
    )


def median_followers_verified_by_language(t: DataFrame) -> DataFrame:
    """Exact median follower count of verified authors' posts per language."""
    rows = t.where(F.col("user.verified") & F.col("user.followers_count").isNotNull()).select(
        "lang", F.col("user.followers_count").alias("followers"))
    return exact_median(rows, "lang", "followers", "median_followers")


def approx_distinct_hashtags_per_day(t: DataFrame) -> DataFrame:
    """Estimated distinct hashtags per UTC posting day: ``day, approx_tags``."""
    return (
        t.select(utc_date(parse_created_at(F.col("created_at"))).alias("day"),
                 F.explode(F.col("entities.hashtags.text")).alias("text"))
        .where(F.col("day").isNotNull() & F.col("text").isNotNull() & (F.col("text") != ""))
        .groupBy("day").agg(F.approx_count_distinct("text", DISTINCT_RSD).alias("approx_tags"))
    )


def sample_posts_by_language(t: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of distinct posts, stratified by language: ``tweet_id, lang``.

    Each post is kept when a seeded hash of its id falls below ``fraction``, so every
    stratum is sampled at the same rate, the same seed always returns the same posts
    whatever the partitioning, and no stratum is ever gathered in one task. The hash
    depends on the post id alone, so the filter runs before deduplication and only the
    sampled deliveries are shuffled.
    """
    scale = 1 << 30
    keep = F.pmod(F.xxhash64(F.col("tweet_id"), F.lit(seed)), F.lit(scale)) < int(fraction * scale)
    return latest_delivery_lang(t.where(keep))



# Reference SQL (DuckDB, over the ``tweets`` table) for the exact median.
MEDIAN_FOLLOWERS_VERIFIED_BY_LANGUAGE_SQL = """
SELECT lang, CAST(median(t."user".followers_count) AS DOUBLE) AS median_followers FROM tweets t
WHERE t."user".verified AND t."user".followers_count IS NOT NULL GROUP BY lang
"""

# Exact values that the estimates approximate (DuckDB, over the ``tweets`` table).
EXACT_DISTINCT_AUTHORS_BY_COUNTRY_SQL = """
SELECT t.place.country AS country, count(DISTINCT t."user".id) AS authors FROM tweets t
WHERE t.place.country IS NOT NULL AND t."user".id IS NOT NULL GROUP BY 1
"""

EXACT_HASHTAG_COUNTS_SQL = """
SELECT h.text AS text, count(*) AS n FROM tweets t, UNNEST(t.entities.hashtags) AS x(h)
WHERE h.text IS NOT NULL AND h.text <> '' GROUP BY 1
"""

EXACT_DISTINCT_HASHTAGS_PER_DAY_SQL = f"""
WITH o AS (SELECT {duck_created_at('t.created_at')} AS ts, h.text AS text
           FROM tweets t, UNNEST(t.entities.hashtags) AS x(h)
           WHERE h.text IS NOT NULL AND h.text <> '')
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT text) AS tags
FROM o WHERE ts IS NOT NULL GROUP BY 1
"""
