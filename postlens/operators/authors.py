"""Author-level views of the post archive: deduplicated posts, profiles, activity.

Unlike the standard analyses, these count people or distinct posts: repeated
deliveries of one post count once wherever a result is described as "distinct".
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.dates import parse_created_at, utc_date, zoned_year
from postlens.operators.analyses import duck_created_at
from postlens.operators.ranking import top_k
from postlens.session import checkpoint_root


def account_dates(t: DataFrame) -> DataFrame:
    """Per post: the author's account creation instant, its UTC date and UTC year."""
    ts = parse_created_at(F.col("user.created_at"))
    return t.select(
        F.col("tweet_id"), F.col("user.id").alias("user_id"), ts.alias("created_ts")
    ).select(
        "tweet_id", "user_id", "created_ts",
        utc_date("created_ts").alias("created_date"),
        F.year(utc_date("created_ts")).alias("created_year"),
    )


def dedup_posts(t: DataFrame) -> DataFrame:
    """One row per post id, keeping the latest delivery's author and language.

    A single hash aggregation keyed by tweet_id; repeated deliveries are few per id,
    so no key is hot. Deliveries with the same latest ``received_at`` should agree; if
    they do not, the one with a known language, then a known author, wins, and the
    remaining ties go to the larger values, so the result never depends on row order.
    """
    latest = F.struct(
        "received_at",
        F.col("lang").isNotNull(), F.coalesce("lang", F.lit("")),
        F.col("user.id").isNotNull(), F.coalesce("user.id", F.lit(0)),
    )
    return t.groupBy("tweet_id").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by(F.struct(F.col("user.id").alias("user_id"), F.col("lang")), latest).alias("latest"),
    ).select("tweet_id", "received_at", "deliveries", "latest.user_id", "latest.lang")


def latest_delivery_lang(t: DataFrame) -> DataFrame:
    """Each distinct post with the language of its latest delivery: ``tweet_id, lang``.

    Ties are broken as in ``dedup_posts``, so both agree on every post's language.
    """
    latest = F.struct("received_at", F.col("lang").isNotNull(), F.coalesce("lang", F.lit("")))
    return t.groupBy("tweet_id").agg(F.max_by("lang", latest).alias("lang"))


_PROFILE = ("screen_name", "verified", "followers_count", "last_tweet_id", "last_received_at")


def author_profiles(t: DataFrame) -> DataFrame:
    """Each author's profile on their latest post (greatest tweet_id, then received_at)."""
    profile = F.struct("user.screen_name", "user.verified", "user.followers_count",
                       F.col("tweet_id").alias("last_tweet_id"), F.col("received_at").alias("last_received_at"))
    return (
        t.where(F.col("user.id").isNotNull())
        .groupBy(F.col("user.id").alias("user_id"))
        .agg(F.max_by(profile, F.struct("tweet_id", "received_at")).alias("p"),
             F.count_distinct("tweet_id").alias("post_count"))
        .select("user_id", *[f"p.{c}" for c in _PROFILE], "post_count")
    )


def author_latest_profile(t: DataFrame) -> DataFrame:
    """Author profiles without the receive time of their latest post."""
    return author_profiles(t).drop("last_received_at")


def merge_author_profiles(profiles: DataFrame, t: DataFrame, archived: DataFrame) -> DataFrame:
    """An author table brought up to date with the posts ``t``.

    The profile on the later post wins, whichever side it is on. ``archived`` holds the
    posts that ``profiles`` already covers: those add nothing to ``post_count``, so batches
    may overlap, come in any order or be merged again.
    """
    def author_posts(posts: DataFrame) -> DataFrame:
        return posts.select(F.col("user.id").alias("user_id"), "tweet_id")

    added = (author_posts(t).distinct().join(author_posts(archived), ["user_id", "tweet_id"], "left_anti")
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("post_count")))
    updates = (author_profiles(t).drop("post_count").join(added, "user_id", "left")
               .fillna(0, ["post_count"]))
    return latest_profiles(profiles.unionByName(updates))


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One row per author from several: the profile on the latest post, and all posts counted."""
    latest = F.max_by(F.struct(*_PROFILE), F.struct("last_tweet_id", "last_received_at"))
    return (
        profiles.groupBy("user_id")
        .agg(latest.alias("p"), F.sum("post_count").alias("post_count"))
        .select("user_id", *[f"p.{c}" for c in _PROFILE], "post_count")
    )


def most_active_authors(t: DataFrame, k: int = 10) -> DataFrame:
    """Authors with the most distinct posts; repeated deliveries count once."""
    counts = (
        t.where(F.col("user.id").isNotNull())
        .groupBy(F.col("user.id").alias("user_id"))
        .agg(F.count_distinct("tweet_id").alias("post_count"))
    )
    return top_k(counts, "post_count", "user_id", k)


def distinct_authors_per_year(t: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct authors by account-creation year (people, not posts), ascending by year.

    The creation text is parsed once per distinct (text, author) pair, not per post.
    """
    pairs = (
        t.where(F.col("user.id").isNotNull())
        .select(F.col("user.created_at").alias("created_at"), F.col("user.id").alias("user_id"))
        .distinct()
    )
    year = zoned_year(parse_created_at(F.col("created_at")), tz)
    return (
        pairs.select(year.alias("year"), "user_id")
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count_distinct("user_id").alias("author_count"))
        .orderBy("year")
    )


def verified_authors_by_country(t: DataFrame) -> DataFrame:
    """Distinct verified authors who posted from each country."""
    return (
        t.where(F.col("place.country").isNotNull() & F.col("user.id").isNotNull()
                & F.col("user.verified"))
        .groupBy(F.col("place.country").alias("country"))
        .agg(F.count_distinct("user.id").alias("author_count"))
    )


def author_sessions(t: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each author's distinct posts into sessions separated by more than ``gap_minutes``."""
    posts = (
        t.where(F.col("user.id").isNotNull())
        .select(F.col("user.id").alias("user_id"), "tweet_id",
                parse_created_at(F.col("created_at")).alias("ts"))
        .where(F.col("ts").isNotNull())
    )
    return sessions_from_posts(posts, gap_minutes)


def sessions_from_posts(posts: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 300) -> DataFrame:
    """Sessions of ``user_id, tweet_id, ts`` rows; repeated post ids count once.

    Output: ``user_id, session_start, session_end, post_count``.

    A plain window over each author would put a very busy account into a single task.
    Instead posts are windowed per (author, time bucket): the lag inside a bucket gives
    most gaps, and small per-bucket summaries (one row per author and active bucket,
    bounded by the time span, not by the data volume) supply the previous post and the
    running session start across bucket edges. Every shuffle is keyed by
    (author, bucket) or carries only per-bucket summaries.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    checkpoint_root(posts.sparkSession)
    # The distinct posts and their session flags each feed two branches below; a
    # reliable checkpoint computes each once instead of once per branch.
    posts = (
        posts.groupBy("user_id", "tweet_id").agg(F.min("ts").alias("ts"))
        .withColumn("bucket", F.floor(F.unix_seconds("ts") / bucket_seconds))
        .checkpoint(eager=True)
    )
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("ts", "tweet_id")
    by_bucket = Window.partitionBy("user_id").orderBy("bucket")

    edges = (
        posts.groupBy("user_id", "bucket").agg(F.max("ts").alias("last_ts"))
        .withColumn("prev_last", F.lag("last_ts").over(by_bucket))
        .select("user_id", "bucket", "prev_last")
    )
    flagged = (
        posts.join(edges, ["user_id", "bucket"])
        .withColumn("prev", F.coalesce(F.lag("ts").over(in_bucket), F.col("prev_last")))
        .withColumn(
            "is_start",
            F.col("prev").isNull() | ((F.unix_micros("ts") - F.unix_micros("prev")) > gap_us),
        )
        .withColumn(
            "open_start",
            F.max(F.when(F.col("is_start"), F.col("ts"))).over(
                in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .select("user_id", "bucket", "ts", "is_start", "open_start")
        .checkpoint(eager=True)
    )
    carried = (
        flagged.groupBy("user_id", "bucket")
        .agg(F.max(F.when(F.col("is_start"), F.col("ts"))).alias("last_start"))
        .withColumn("carry", F.last("last_start", ignorenulls=True).over(
            by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
        .select("user_id", "bucket", "carry")
    )
    return (
        flagged.join(carried, ["user_id", "bucket"])
        .withColumn("session_start", F.coalesce("open_start", "carry"))
        .groupBy("user_id", "session_start")
        .agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("post_count"))
    )



# Reference SQL (DuckDB, over the ``tweets`` table).
ACCOUNT_DATES_SQL = f"""
WITH p AS (SELECT tweet_id, t."user".id AS user_id, {duck_created_at('t."user".created_at')} AS ts FROM tweets t)
SELECT tweet_id, user_id, ts AT TIME ZONE 'UTC' AS created_ts,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS created_date,
       CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS created_year
FROM p
"""

DEDUP_POSTS_SQL = """
SELECT tweet_id, max(received_at) AS received_at, count(*) AS deliveries,
       arg_max_null(t."user".id, (received_at, lang IS NOT NULL, coalesce(lang, ''),
                             t."user".id IS NOT NULL, coalesce(t."user".id, 0))) AS user_id,
       arg_max_null(lang, (received_at, lang IS NOT NULL, coalesce(lang, ''),
                      t."user".id IS NOT NULL, coalesce(t."user".id, 0))) AS lang
FROM tweets t GROUP BY tweet_id
"""

AUTHOR_LATEST_PROFILE_SQL = """
SELECT t."user".id AS user_id,
       arg_max_null(t."user".screen_name, (tweet_id, received_at)) AS screen_name,
       arg_max_null(t."user".verified, (tweet_id, received_at)) AS verified,
       arg_max_null(t."user".followers_count, (tweet_id, received_at)) AS followers_count,
       max(tweet_id) AS last_tweet_id,
       count(DISTINCT tweet_id) AS post_count
FROM tweets t WHERE t."user".id IS NOT NULL GROUP BY 1
"""

MOST_ACTIVE_AUTHORS_SQL = """
SELECT t."user".id AS user_id, count(DISTINCT tweet_id) AS post_count
FROM tweets t WHERE t."user".id IS NOT NULL GROUP BY 1
ORDER BY post_count DESC, user_id ASC LIMIT 10
"""

DISTINCT_AUTHORS_PER_YEAR_SQL = f"""
WITH p AS (SELECT t."user".id AS uid, {duck_created_at('t."user".created_at')} AS ts
           FROM tweets t WHERE t."user".id IS NOT NULL)
SELECT CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, count(DISTINCT uid) AS author_count
FROM p WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

VERIFIED_AUTHORS_BY_COUNTRY_SQL = """
SELECT t.place.country AS country, count(DISTINCT t."user".id) AS author_count FROM tweets t
WHERE t.place.country IS NOT NULL AND t."user".id IS NOT NULL AND t."user".verified GROUP BY 1
"""

AUTHOR_SESSIONS_SQL = f"""
WITH p AS (
  SELECT t."user".id AS user_id, tweet_id, min({duck_created_at('t.created_at')}) AS ts
  FROM tweets t WHERE t."user".id IS NOT NULL GROUP BY 1, 2),
q AS (SELECT * FROM p WHERE ts IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
            THEN 1 ELSE 0 END AS s
  FROM q WINDOW w AS (PARTITION BY user_id ORDER BY ts, tweet_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, tweet_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(ts) AT TIME ZONE 'UTC' AS session_start, max(ts) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS post_count
FROM n GROUP BY user_id, sid
"""
