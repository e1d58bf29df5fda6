"""Multi-level counts, shares and per-day delivery statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.dates import parse_created_at, utc_date
from postlens.operators.analyses import duck_created_at


def verified_share_by_country(t: DataFrame) -> DataFrame:
    """Per non-null country: posts, posts by verified authors and the verified share."""
    return (
        t.where(F.col("place.country").isNotNull())
        .groupBy(F.col("place.country").alias("country"))
        .agg(F.count(F.lit(1)).alias("tweet_count"),
             F.count_if(F.col("user.verified")).alias("verified_count"))
        .withColumn("share", (F.col("verified_count") / F.col("tweet_count")).cast("double"))
    )


def language_country_rollup(t: DataFrame) -> DataFrame:
    """Posts by (country, lang), with country subtotals and a grand total.

    ``grouping_id`` tells a subtotal row from a row whose country or lang is really null.
    """
    levels = F.when(F.col("gid") == 0, "country_lang").when(F.col("gid") == 1, "country").otherwise("all")
    return (
        t.select(F.col("place.country").alias("country"), "lang")
        .rollup("country", "lang")
        .agg(F.count(F.lit(1)).alias("tweet_count"), F.grouping_id().alias("gid"))
        .select(levels.alias("level"), "country", "lang", "tweet_count")
    )


def daily_posts_by_language(t: DataFrame) -> DataFrame:
    """Posts per UTC posting day and language; unreadable post times are dropped."""
    day = utc_date(parse_created_at(F.col("created_at")))
    return (
        t.select(day.alias("day"), "lang").where(F.col("day").isNotNull())
        .groupBy("day", "lang").agg(F.count(F.lit(1)).alias("post_count"))
    )


def late_arrivals_by_day(t: DataFrame) -> DataFrame:
    """Per UTC posting day: deliveries, those over 10 minutes and 24 hours late, and the largest delay.

    Helps choose a stream's lateness allowance.
    """
    ts = parse_created_at(F.col("created_at"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return (
        t.select(ts.alias("ts"), "received_at").where(F.col("ts").isNotNull())
        .select(utc_date("ts").alias("day"), delay_us.alias("delay_us"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_us") > 600 * 1_000_000).alias("late_10m"),
            F.count_if(F.col("delay_us") > 86_400 * 1_000_000).alias("late_1d"),
            F.max("delay_us").alias("max_delay_us"),
        )
        .select("day", "rows", "late_10m", "late_1d",
                F.expr("max_delay_us div 1000000").alias("max_delay_s"))
    )


def posts_by_place_type(t: DataFrame, places: DataFrame) -> DataFrame:
    """Tagged posts by the directory's place type and country code.

    Posts whose place id is missing from the directory form the group with both null.
    The directory side is projected to three columns; Catalyst broadcasts it when its
    measured size is under the broadcast threshold and falls back to a shuffle join
    otherwise.
    """
    directory = places.select(F.col("place_id"), "place_type", "country_code")
    tagged = t.where(F.col("place.id").isNotNull()).select(F.col("place.id").alias("place_id"))
    return (
        tagged.join(directory, "place_id", "left")
        .groupBy("place_type", "country_code")
        .agg(F.count(F.lit(1)).alias("post_count"))
    )



# Reference SQL (DuckDB, over the ``tweets`` and ``places`` tables).
VERIFIED_SHARE_BY_COUNTRY_SQL = """
SELECT t.place.country AS country, count(*) AS tweet_count,
       CAST(count(*) FILTER (WHERE t."user".verified) AS BIGINT) AS verified_count,
       CAST(count(*) FILTER (WHERE t."user".verified) AS DOUBLE) / count(*) AS share
FROM tweets t WHERE t.place.country IS NOT NULL GROUP BY 1
"""

LANGUAGE_COUNTRY_ROLLUP_SQL = """
SELECT 'country_lang' AS level, t.place.country AS country, lang, count(*) AS tweet_count
FROM tweets t GROUP BY 2, 3
UNION ALL
SELECT 'country', t.place.country, NULL, count(*) FROM tweets t GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*) FROM tweets
"""

DAILY_POSTS_BY_LANGUAGE_SQL = f"""
WITH p AS (SELECT {duck_created_at('created_at')} AS ts, lang FROM tweets)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, lang, count(*) AS post_count
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVALS_BY_DAY_SQL = f"""
WITH p AS (SELECT {duck_created_at('created_at')} AS ts, received_at FROM tweets),
d AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
             epoch_us(received_at) - epoch_us(ts) AS delay_us FROM p WHERE ts IS NOT NULL)
SELECT day, count(*) AS rows,
       CAST(count(*) FILTER (WHERE delay_us > 600000000) AS BIGINT) AS late_10m,
       CAST(count(*) FILTER (WHERE delay_us > 86400000000) AS BIGINT) AS late_1d,
       CAST(trunc(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s
FROM d GROUP BY day
"""

POSTS_BY_PLACE_TYPE_SQL = """
SELECT p.place_type, p.country_code, count(*) AS post_count
FROM tweets t LEFT JOIN places p ON p.place_id = t.place.id
WHERE t.place.id IS NOT NULL GROUP BY 1, 2
"""


def country_posting_hours(t: DataFrame) -> DataFrame:
    """Daily rhythm per country: posts by UTC hour of day of the post time.

    One row per (country, hour 0-23) with posts: ``post_count``, ``share`` of the
    country's posts with a readable time, and ``is_peak`` for the country's busiest
    hour (ties to the earliest). Posts without a country or readable time are left out.
    """
    ts = parse_created_at(F.col("created_at"))
    hourly = (
        t.where(F.col("place.country").isNotNull())
        .select(F.col("place.country").alias("country"),
                F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int").alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("country", "hour").agg(F.count(F.lit(1)).alias("post_count"))
    )
    # At most 24 rows per country, so these windows stay small.
    per_country = Window.partitionBy("country")
    ranked = Window.partitionBy("country").orderBy(F.col("post_count").desc(), F.col("hour").asc())
    return (
        hourly.withColumn("share", F.col("post_count") / F.sum("post_count").over(per_country))
        .withColumn("is_peak", F.row_number().over(ranked) == 1)
    )


# Reference SQL (DuckDB, over the ``tweets`` table) for country_posting_hours.
COUNTRY_POSTING_HOURS_SQL = f"""
WITH p AS (SELECT t.place.country AS country,
                  CAST(hour(({duck_created_at('t.created_at')}) AT TIME ZONE 'UTC') AS INTEGER) AS hour
           FROM tweets t WHERE t.place.country IS NOT NULL),
h AS (SELECT country, hour, count(*) AS post_count FROM p WHERE hour IS NOT NULL GROUP BY 1, 2)
SELECT country, hour, post_count,
       post_count / sum(post_count) OVER (PARTITION BY country) AS share,
       row_number() OVER (PARTITION BY country ORDER BY post_count DESC, hour ASC) = 1 AS is_peak
FROM h
"""
