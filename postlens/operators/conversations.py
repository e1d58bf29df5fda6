"""Conversations among replies and quotes: threads, and texts that many accounts copy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.graph import connected_components
from postlens.session import checkpoint_root


def parents(replies: DataFrame) -> DataFrame:
    """``post_id, parent_id``: the post answered, else quoted. A parent must be older, so have a smaller id."""
    return (replies.select("post_id", F.coalesce("in_reply_to_id", "quoted_id").alias("parent_id"))
            .where(F.col("parent_id") < F.col("post_id")))


def roots(links: DataFrame) -> DataFrame:
    """``post_id, root_id, depth`` for each ``post_id, parent_id``: where following parents ends, after how many steps.

    Pointer doubling: a post that points some steps up takes over where the post there points
    to, so the steps double each round, and a chain of thousands takes a dozen rounds. Posts
    that point to a root leave the rounds. Post ids must be unique.
    """
    checkpoint_root(links.sparkSession)
    inner = links.select(F.col("post_id").alias("up"), F.lit(True).alias("open"))
    points = (links.select("post_id", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("depth"))
              .join(inner, "up", "left").select("post_id", "up", "depth", F.coalesce("open", F.lit(False)).alias("open"))
              .checkpoint())
    while not points.where("open").isEmpty():
        above = points.select(F.col("post_id").alias("up"), F.col("up").alias("up2"), F.col("depth").alias("depth2"),
                              F.col("open").alias("open2"))
        moved = points.where("open").join(above, "up").select(
            "post_id", F.col("up2").alias("up"), (F.col("depth") + F.col("depth2")).alias("depth"), F.col("open2").alias("open"))
        points = points.where(~F.col("open")).unionByName(moved).checkpoint()
    return points.select("post_id", F.col("up").alias("root_id"), "depth")


def conversation_threads(replies: DataFrame, t: DataFrame) -> DataFrame:
    """One row per post that others answer or quote, directly or further down, and starts a thread.

    Counts cover the posts below the root: answers, mere quotes, authors, the longest way up
    to the root and the latest time. ``root_found`` tells whether the root is in ``replies``
    or the archive ``t``.
    """
    below = roots(parents(replies)).join(
        replies.select("post_id", "in_reply_to_id", "user_id", "posted_at"), "post_id")
    threads = below.groupBy(F.col("root_id").alias("thread_id")).agg(
        F.count("in_reply_to_id").alias("reply_count"),
        F.count_if(F.col("in_reply_to_id").isNull()).alias("quote_count"),
        F.count_distinct("user_id").alias("author_count"),
        F.max("depth").alias("max_depth"), F.max("posted_at").alias("last_at"))
    known = (replies.select(F.col("post_id").alias("thread_id")).union(t.select("tweet_id")).distinct()
             .withColumn("root_found", F.lit(True)))
    return threads.join(known, "thread_id", "left").select(
        "thread_id", F.coalesce("root_found", F.lit(False)).alias("root_found"), "reply_count", "quote_count",
        "author_count", "max_depth", "last_at")


# -- texts that many accounts copy ---------------------------------------------------

def campaign_words(text: Column) -> Column:
    """Distinct words in lower case, in order, without mentions and links."""
    words = F.split(F.lower(text), r"(?U)\s+")
    return F.array_sort(F.array_distinct(F.filter(
        words, lambda w: (w != "") & ~w.startswith("@") & ~w.startswith("http"))))


#: Coordinates in a key, and keys of a set: of sets that share 70% of their words, 2 pairs in a million have no key in common.
COORDINATES, KEYS = 4, 48
_draw = np.random.default_rng(7)
FACTORS = _draw.integers(0, 2**63, COORDINATES * KEYS, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _draw.integers(0, 2**64, COORDINATES * KEYS, np.uint64)


def set_keys(sets: DataFrame) -> DataFrame:
    """``key, beside, id, size, odd1, odd2``: each set (``id, words``) once under each of its keys.

    A key is made of the least hashes of the set's words under some hash functions, so two
    sets have it in common more often the more words they share. ``beside`` is the set's next
    key. Each word flips one of the 128 bits of ``odd1`` and ``odd2``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                size = batch.column(1).value_lengths().to_numpy()
                hashes = batch.column(1).flatten().to_numpy().view(np.uint64)
                starts = np.cumsum(size) - size
                bits = np.uint64(1) << (hashes & np.uint64(63))
                second = (hashes >> np.uint64(6) & np.uint64(1)).astype(bool)
                odd = [np.bitwise_xor.reduceat(np.where(own, bits, np.uint64(0)), starts) for own in (second, ~second)]
                least = np.minimum.reduceat(hashes[:, None] * FACTORS + SHIFTS, starts).reshape(-1, KEYS, COORDINATES)
                keys = np.broadcast_to(np.arange(KEYS, dtype=np.uint64), least.shape[:2])
                for k in range(COORDINATES):
                    keys = (keys ^ least[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                    keys ^= keys >> np.uint64(29)
                columns = [keys, np.roll(keys, -1, axis=1), *(np.repeat(c, KEYS) for c in (
                    batch.column(0).to_numpy(), size.astype(np.int64), *odd))]
                yield pa.RecordBatch.from_arrays([pa.array(c.reshape(-1).view(np.int64)) for c in columns],
                                                 ["key", "beside", "id", "size", "odd1", "odd2"])

    hashed = sets.where(F.size("words") > 0).select(F.col("id").cast("long"), F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.mapInArrow(run, "key long, beside long, id long, size long, odd1 long, odd2 long")


def likely_pairs(keyed: DataFrame, percent: int, near: int) -> DataFrame:
    """Pairs ``src, dst`` of sets with a common key that may share ``percent`` of their words.

    Sets under one key are sorted by their next key, which brings the most similar together,
    and each is compared with the ``near`` before it. So up to ``near`` + 1 sets are compared
    in full. Where a key has more, a set is paired with the closest likely one before it alone:
    that holds a large group together without listing all its pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((6, 0), np.int64)
        for batch in batches:
            before = held.shape[1]
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            key, ids, size, odd = rows[0], rows[2], rows[3], rows[4:].view(np.uint64)
            here, found = np.arange(before, len(key)), []
            crowded = np.zeros(len(key), bool)
            crowded[near:] = key[near:] == key[:-near]
            for back in range(1, near + 1):
                here = here[here >= back]
                here = here[key[here] == key[here - back]]
                if not len(here):
                    break
                other = here - back
                # At most as many bits differ as there are words that only one of the sets has.
                differ = np.bitwise_count(odd[:, here] ^ odd[:, other]).sum(axis=0, dtype=np.int64)
                likely = differ * (100 + percent) <= (size[here] + size[other]) * (100 - percent)
                found.append(np.stack([ids[here[likely]], ids[other[likely]]]))
                here = here[~(likely & crowded[here])]
            held = rows[:, -near:]
            if found:
                pairs = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))], ["src", "dst"])

    return (keyed.repartition("key").sortWithinPartitions("key", "beside", "id").mapInArrow(run, "src long, dst long")
            .where("src < dst").distinct())


def similar_sets(sets: DataFrame, percent: int = 70, near: int = 32) -> DataFrame:
    """Links ``src, dst`` between sets (``id, words``) that share ``percent`` of all words either has.

    Sets meet under common keys, so each is listed a fixed number of times, however many sets
    there are and however common their words. Likely pairs are confirmed on all their words.
    In groups of more than ``near`` similar sets, links join the group but not each pair.
    """
    words = sets.select("id", "words")
    shared = F.size(F.array_intersect("a", "b"))
    return (likely_pairs(set_keys(sets), percent, near).join(words.toDF("src", "a"), "src").join(words.toDF("dst", "b"), "dst")
            .where(shared * 100 >= (F.size("a") + F.size("b") - shared) * percent).select("src", "dst"))


def copied_reply_campaigns(replies: DataFrame, least_words: int = 8, percent: int = 70, least_authors: int = 3) -> DataFrame:
    """Posts of campaigns, in which several accounts post nearly the same words: ``post_id, campaign_id``.

    Posts with the same words count as one text. Texts are linked if they share ``percent``
    of their words, and linked texts form a group, named by its smallest post id. Groups of
    fewer than ``least_authors`` known accounts are left out.
    """
    checkpoint_root(replies.sparkSession)
    posts = replies.select("post_id", "user_id", campaign_words(F.col("text")).alias("words")).where(
        F.size("words") >= least_words)
    texts = posts.groupBy("words").agg(F.min("post_id").alias("id")).checkpoint()
    links = similar_sets(texts, percent).checkpoint()
    groups = connected_components(replies.sparkSession, links).select(F.col("user_id").alias("id"), "component_id")
    named = texts.join(groups, "id", "left").select("words", F.coalesce("component_id", "id").alias("campaign_id"))
    grouped = posts.join(named, "words").select("post_id", "user_id", "campaign_id").checkpoint()
    large = (grouped.groupBy("campaign_id").agg(F.count_distinct("user_id").alias("authors"))
             .where(F.col("authors") >= least_authors))
    return grouped.join(large, "campaign_id", "left_semi").select("post_id", "campaign_id")


# Reference SQL (DuckDB, over the tables ``replies`` and ``tweets``).
CONVERSATION_THREADS_SQL = """
WITH RECURSIVE links AS (
  SELECT post_id, coalesce(in_reply_to_id, quoted_id) AS parent FROM replies
  WHERE coalesce(in_reply_to_id, quoted_id) < post_id),
up AS (
  SELECT post_id, parent AS top, CAST(1 AS BIGINT) AS depth FROM links
  UNION ALL SELECT up.post_id, links.parent, depth + 1 FROM up JOIN links ON links.post_id = up.top),
roots AS (SELECT post_id, min(top) AS thread_id, max(depth) AS depth FROM up GROUP BY 1)
SELECT thread_id,
       thread_id IN (SELECT post_id FROM replies) OR thread_id IN (SELECT tweet_id FROM tweets) AS root_found,
       count(in_reply_to_id) AS reply_count, count(*) - count(in_reply_to_id) AS quote_count,
       count(DISTINCT user_id) AS author_count, max(depth) AS max_depth, max(posted_at) AS last_at
FROM roots JOIN replies USING (post_id) GROUP BY thread_id
"""
