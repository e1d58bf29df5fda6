"""Hashtag analyses beyond the standard ranking: time series, first use, co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.dates import parse_created_at, utc_date, utc_hour
from postlens.functions.text import fold_label_udf
from postlens.operators.analyses import duck_created_at
from postlens.operators.ranking import top_k


def dated_hashtags(t: DataFrame) -> DataFrame:
    """Hashtag occurrences with non-null, non-empty text, with the post's id and instant."""
    return (
        t.select("tweet_id", parse_created_at(F.col("created_at")).alias("ts"),
                 F.explode(F.col("entities.hashtags.text")).alias("text"))
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
    )


def hourly_hashtag_counts(t: DataFrame) -> DataFrame:
    """Occurrences per (UTC hour of posting, exact text)."""
    return (
        dated_hashtags(t).where(F.col("ts").isNotNull())
        .groupBy(utc_hour("ts").alias("hour_start"), "text")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def daily_hashtag_counts(t: DataFrame) -> DataFrame:
    return (
        dated_hashtags(t).where(F.col("ts").isNotNull())
        .groupBy("text", utc_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("day_count"))
    )


def hashtag_daily_growth(t: DataFrame) -> DataFrame:
    """Day-over-day change of each hashtag's occurrences.

    The window runs over the (text, day) aggregate, so a partition holds one row per
    active day of one tag, however popular the tag is.
    """
    w = Window.partitionBy("text").orderBy("day")
    daily = daily_hashtag_counts(t)
    prev_day = F.lag("day").over(w)
    prev = F.when(prev_day == F.date_sub(F.col("day"), 1), F.lag("day_count").over(w)).otherwise(F.lit(0))
    return daily.select(
        "text", "day", "day_count", prev.cast("long").alias("prev_count")
    ).withColumn("change", F.col("day_count") - F.col("prev_count"))


def hashtag_first_seen(t: DataFrame) -> DataFrame:
    """First instant and first post of each hashtag, with its total occurrences."""
    first = F.min(F.when(F.col("ts").isNotNull(), F.struct("ts", "tweet_id")))
    return (
        dated_hashtags(t).groupBy("text")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("occurrences"))
        .select("text", F.col("first.ts").alias("first_at"),
                F.col("first.tweet_id").alias("first_tweet_id"), "occurrences")
    )


def hashtag_pairs(t: DataFrame) -> DataFrame:
    """Per post, every unordered pair of its distinct non-empty hashtags (tag_a < tag_b)."""
    tags = F.array_sort(F.array_distinct(F.filter(
        F.col("entities.hashtags.text"), lambda x: x.isNotNull() & (x != ""))))
    pairs = F.expr(
        "flatten(transform(sequence(0, size(tags) - 2), i -> "
        "transform(slice(tags, i + 2, size(tags)), b -> named_struct('tag_a', tags[i], 'tag_b', b))))"
    )
    return (
        t.select(tags.alias("tags")).where(F.size("tags") >= 2)
        .select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
    )


def hashtag_cooccurrence(t: DataFrame) -> DataFrame:
    """Number of posts (deliveries) carrying both tags, per unordered pair."""
    return hashtag_pairs(t).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("pair_count"))


def top_hashtags_folded(t: DataFrame, k: int = 10) -> DataFrame:
    """Most used hashtags when case and Unicode form are ignored.

    Exact texts are counted on the JVM first; only the distinct texts go through the
    Python folding function, and the folded tags are then re-aggregated.
    """
    exact = (
        t.select(F.explode(F.col("entities.hashtags.text")).alias("text"))
        .where(F.col("text").isNotNull())
        .groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    )
    folded = (
        exact.select(fold_label_udf("text").alias("tag"), "n")
        .where(F.col("tag").isNotNull())
        .groupBy("tag").agg(F.sum("n").alias("hashtags_count"))
    )
    return top_k(folded, "hashtags_count", "tag", k)



_DATED_HASHTAGS = f"""
SELECT t.tweet_id, {duck_created_at('t.created_at')} AS ts, h.text AS text
FROM tweets t CROSS JOIN UNNEST(t.entities.hashtags) AS x(h)
WHERE h.text IS NOT NULL AND h.text <> ''
"""

# Reference SQL (DuckDB, over the ``tweets`` table).
HOURLY_HASHTAG_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, text, count(*) AS occurrences
FROM ({_DATED_HASHTAGS}) WHERE ts IS NOT NULL GROUP BY 1, 2
"""

HASHTAG_DAILY_GROWTH_SQL = f"""
WITH d AS (SELECT text, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS day_count
           FROM ({_DATED_HASHTAGS}) WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT d.text, d.day, d.day_count, coalesce(p.day_count, 0) AS prev_count,
       d.day_count - coalesce(p.day_count, 0) AS change
FROM d LEFT JOIN d AS p ON p.text = d.text AND p.day = d.day - INTERVAL 1 DAY
"""

HASHTAG_FIRST_SEEN_SQL = f"""
WITH o AS ({_DATED_HASHTAGS}),
f AS (SELECT text, min(ts) AS first_at FROM o GROUP BY text)
SELECT f.text, f.first_at AT TIME ZONE 'UTC' AS first_at,
       (SELECT min(o2.tweet_id) FROM o o2 WHERE o2.text = f.text AND o2.ts = f.first_at) AS first_tweet_id,
       (SELECT count(*) FROM o o3 WHERE o3.text = f.text) AS occurrences
FROM f
"""

HASHTAG_COOCCURRENCE_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_filter(list_transform(t.entities.hashtags, lambda h: h.text),
                                   lambda x: x IS NOT NULL AND x <> '')) AS tags
  FROM tweets t),
u AS (SELECT rid, unnest(tags) AS tag FROM r)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_count
FROM u a JOIN u b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2
"""


def country_hashtag_lift(t: DataFrame, min_count: int = 5, n: int = 3) -> DataFrame:
    """Per country, the hashtags most over-represented there relative to all countries.

    lift = (occurrences in the country / all occurrences in the country) /
           (occurrences in all countries / all occurrences), over posts with a country
    and non-empty tag texts. Pairs seen fewer than ``min_count`` times are left out;
    each country keeps its ``n`` highest lifts (then more occurrences, then text).
    Output: ``country, text, occurrences, lift, rn``.

    The per-country totals are one row per country and join without a shuffle of the
    pairs when adaptive execution finds them small; the per-tag totals join on text.
    """
    pairs = (
        t.where(F.col("place.country").isNotNull())
        .select(F.col("place.country").alias("country"),
                F.explode(F.col("entities.hashtags.text")).alias("text"))
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
        .groupBy("country", "text").agg(F.count(F.lit(1)).alias("occurrences"))
    )
    per_country = pairs.groupBy("country").agg(F.sum("occurrences").alias("country_total"))
    # One row per country, so the grand total is a window over a small table.
    per_country = per_country.withColumn("total", F.sum("country_total").over(Window.partitionBy()))
    per_text = pairs.groupBy("text").agg(F.sum("occurrences").alias("text_total"))
    scored = (
        pairs.where(F.col("occurrences") >= min_count)
        .join(per_country, "country").join(per_text, "text")
        # The same ratio, arranged so that a tag used only in one country gets exactly
        # total / country_total and such tags tie cleanly.
        .withColumn("lift", (F.col("occurrences") / F.col("text_total"))
                    / (F.col("country_total") / F.col("total")))
    )
    w = Window.partitionBy("country").orderBy(
        F.col("lift").desc(), F.col("occurrences").desc(), F.col("text").asc())
    return (
        scored.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
        .select("country", "text", "occurrences", "lift", "rn")
    )


# Reference SQL (DuckDB, over the ``tweets`` table) for country_hashtag_lift.
COUNTRY_HASHTAG_LIFT_SQL = """
WITH p AS (
  SELECT t.place.country AS country, h.text AS text, count(*) AS occurrences
  FROM tweets t, UNNEST(t.entities.hashtags) AS x(h)
  WHERE t.place.country IS NOT NULL AND h.text IS NOT NULL AND h.text <> ''
  GROUP BY 1, 2),
c AS (SELECT country, sum(occurrences) AS country_total FROM p GROUP BY 1),
g AS (SELECT text, sum(occurrences) AS text_total FROM p GROUP BY 1),
n AS (SELECT sum(occurrences) AS total FROM p),
s AS (
  SELECT p.country, p.text, p.occurrences,
         (p.occurrences / g.text_total) / (c.country_total / n.total) AS lift
  FROM p JOIN c USING (country) JOIN g USING (text) CROSS JOIN n
  WHERE p.occurrences >= 5),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country
                ORDER BY lift DESC, occurrences DESC, text ASC) AS INTEGER) AS rn FROM s)
SELECT country, text, occurrences, lift, rn FROM r WHERE rn <= 3
"""
