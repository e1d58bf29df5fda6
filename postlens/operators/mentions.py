"""The mention graph and account-level mention and retweet rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import parse_created_at
from postlens.operators.analyses import duck_created_at
from postlens.operators.ranking import top_k


def mention_edges(t: DataFrame) -> DataFrame:
    """Directed edges author -> mentioned account with occurrence counts (self-mentions kept)."""
    # Project the nested fields before exploding, so the scan reads only these two.
    return (
        t.select(F.col("user.id").alias("src_id"), F.col("entities.user_mentions.id").alias("ids"))
        .where(F.col("src_id").isNotNull())
        .select("src_id", F.explode("ids").alias("dst_id"))
        .where(F.col("dst_id").isNotNull())
        .groupBy("src_id", "dst_id")
        .agg(F.count(F.lit(1)).alias("mention_count"))
    )


def mutual_mentions(edges: DataFrame) -> DataFrame:
    """Unordered pairs a < b that mention each other, with the count in each direction.

    Grouping both directions under one unordered key replaces a self-join of the edges.
    """
    a = F.least("src_id", "dst_id")
    b = F.greatest("src_id", "dst_id")
    return (
        edges.where(F.col("src_id") != F.col("dst_id"))
        .groupBy(a.alias("a_id"), b.alias("b_id"))
        .agg(
            F.sum(F.when(F.col("src_id") == a, F.col("mention_count"))).alias("a_to_b"),
            F.sum(F.when(F.col("src_id") == b, F.col("mention_count"))).alias("b_to_a"),
        )
        .where(F.col("a_to_b").isNotNull() & F.col("b_to_a").isNotNull())
    )


def top_mentioned_accounts(t: DataFrame, k: int = 10) -> DataFrame:
    """Most mentioned accounts by id, with their most frequent screen name."""
    m = (
        t.select(F.explode(F.col("entities.user_mentions")).alias("m"))
        .select(F.col("m.id").alias("user_id"), F.col("m.screen_name").alias("screen_name"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "screen_name").agg(F.count(F.lit(1)).alias("n"))
    )
    best_name = F.min(F.when(F.col("screen_name").isNotNull(),
                             F.struct((-F.col("n")).alias("neg_n"), F.col("screen_name"))))
    per_account = m.groupBy("user_id").agg(
        F.sum("n").alias("mention_count"), best_name.alias("best")
    ).select("user_id", F.col("best.screen_name").alias("screen_name"), "mention_count")
    return top_k(per_account, "mention_count", "user_id", k)


def top_retweeted_posts(t: DataFrame, k: int = 10) -> DataFrame:
    """Posts retweeted by the most distinct retweets."""
    counts = (
        t.where(F.col("retweeted_id").isNotNull())
        .groupBy("retweeted_id")
        .agg(F.count_distinct("tweet_id").alias("retweet_count"))
    )
    return top_k(counts, "retweet_count", "retweeted_id", k)


# Reference SQL (DuckDB, over the ``tweets`` table).
MENTION_EDGES_SQL = """
SELECT t."user".id AS src_id, m.id AS dst_id, count(*) AS mention_count
FROM tweets t CROSS JOIN UNNEST(t.entities.user_mentions) AS x(m)
WHERE t."user".id IS NOT NULL AND m.id IS NOT NULL GROUP BY 1, 2
"""

MUTUAL_MENTIONS_SQL = f"""
WITH e AS ({MENTION_EDGES_SQL})
SELECT x.src_id AS a_id, x.dst_id AS b_id, x.mention_count AS a_to_b, y.mention_count AS b_to_a
FROM e x JOIN e y ON x.src_id = y.dst_id AND x.dst_id = y.src_id
WHERE x.src_id < x.dst_id
"""

TOP_MENTIONED_ACCOUNTS_SQL = """
WITH o AS (SELECT m.id AS user_id, m.screen_name AS screen_name
           FROM tweets t CROSS JOIN UNNEST(t.entities.user_mentions) AS x(m) WHERE m.id IS NOT NULL),
n AS (SELECT user_id, screen_name, count(*) AS c FROM o WHERE screen_name IS NOT NULL GROUP BY 1, 2),
b AS (SELECT user_id, arg_min(screen_name, (-c, screen_name)) AS screen_name FROM n GROUP BY 1),
a AS (SELECT user_id, count(*) AS mention_count FROM o GROUP BY 1)
SELECT a.user_id, b.screen_name, a.mention_count FROM a LEFT JOIN b USING (user_id)
ORDER BY mention_count DESC, user_id ASC LIMIT 10
"""

TOP_RETWEETED_POSTS_SQL = """
SELECT retweeted_id, count(DISTINCT tweet_id) AS retweet_count FROM tweets
WHERE retweeted_id IS NOT NULL GROUP BY 1 ORDER BY retweet_count DESC, retweeted_id ASC LIMIT 10
"""


def retweet_cascades(t: DataFrame) -> DataFrame:
    """How far and how long each retweeted post spread.

    One row per retweeted post id: ``retweet_count`` (distinct retweets),
    ``retweeting_authors`` (distinct non-null authors of those retweets), ``posted_at``
    (the original's earliest readable post time, null when the original is not in the
    archive), ``last_retweet_at`` and ``spread_hours`` between the two.

    Retweets are aggregated per original before the join, so a post retweeted millions
    of times is one row on the join, not a hot key.
    """
    ts = parse_created_at(F.col("created_at"))
    spread = (
        t.where(F.col("retweeted_id").isNotNull())
        .groupBy("retweeted_id")
        .agg(
            F.count_distinct("tweet_id").alias("retweet_count"),
            F.count_distinct("user.id").alias("retweeting_authors"),
            F.max(ts).alias("last_retweet_at"),
        )
    )
    originals = t.select(F.col("tweet_id").alias("retweeted_id"), ts.alias("ts")).groupBy(
        "retweeted_id").agg(F.min("ts").alias("posted_at"))
    hours = (F.unix_micros("last_retweet_at") - F.unix_micros("posted_at")) / 3.6e9
    return (
        spread.join(originals, "retweeted_id", "left")
        .select("retweeted_id", "retweet_count", "retweeting_authors", "posted_at",
                "last_retweet_at", hours.alias("spread_hours"))
    )


# Reference SQL (DuckDB, over the ``tweets`` table) for retweet_cascades.
RETWEET_CASCADES_SQL = f"""
WITH r AS (
  SELECT retweeted_id, count(DISTINCT tweet_id) AS retweet_count,
         count(DISTINCT t."user".id) AS retweeting_authors,
         max({duck_created_at('t.created_at')}) AS last_retweet_at
  FROM tweets t WHERE retweeted_id IS NOT NULL GROUP BY 1),
o AS (SELECT tweet_id AS retweeted_id, min({duck_created_at('t.created_at')}) AS posted_at
      FROM tweets t GROUP BY 1)
SELECT r.retweeted_id, r.retweet_count, r.retweeting_authors,
       o.posted_at AT TIME ZONE 'UTC' AS posted_at, r.last_retweet_at AT TIME ZONE 'UTC' AS last_retweet_at,
       (epoch_us(r.last_retweet_at) - epoch_us(o.posted_at)) / 3.6e9 AS spread_hours
FROM r LEFT JOIN o USING (retweeted_id)
"""
