"""Mixing text sources to target weights by Sainte-Lague apportionment.

Words are handed out in equal blocks. A source's target is its weighted share of the
words to take; the highest quotients target / (2k + 1) win the blocks, first among the
sources and then among the shards of each source, so every shard gets an integer quota.
Within a shard the documents lie in a seeded order on a ring; the quota takes whole
turns of the ring and then consecutive blocks from a seeded starting block.

Everything is a DataFrame expression. Only (doc_id, source, size) rows are shuffled, and
a large source is spread over shards, so no window holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from postlens.llm.frames import checkpointed

WORD = r"[^\x20\x09-\x0D]+"


def apportion(units: DataFrame, group: Sequence[str], order: Sequence[str], weight: str,
              seats: str, quota: str) -> DataFrame:
    """Sainte-Lague: adds ``quota``, the share of the group's ``seats`` each unit wins.

    ``seats`` holds the same total on every row of a group. Ties between quotients go to
    the first unit by ``order``. A group whose weights are all zero gets no seats.
    The seats of which every unit is sure follow in closed form from two divisors that
    bracket the right one; only the rest, fewer than two per unit, are ranked.
    """
    all_of = W.partitionBy(*group)
    n, t = F.col(seats).cast("double"), F.col(weight).cast("double")
    total, m = F.sum(t).over(all_of), F.count(F.lit(1)).over(all_of)

    def won(twice: Column) -> Column:
        share = F.when(total > 0, t * twice / total).otherwise(F.lit(0.0))
        return F.greatest(F.lit(0), F.floor((share + 1) / 2)).cast("long")

    bounds = units.withColumns({"_sure": won(F.greatest(2 * n - m, F.lit(0.0))), "_most": won(2 * n + m)})
    bounds = bounds.withColumn("_left", F.col(seats) - F.sum("_sure").over(all_of))
    # The last candidate stands for the seats a unit does not win, so that no unit is lost.
    tried = bounds.withColumn("_k", F.explode(F.sequence("_sure", F.col("_most"))))
    real = F.col("_k") < F.col("_most")
    by_quotient = all_of.orderBy(F.when(real, -t / (2 * F.col("_k") + 1)).asc_nulls_last(), *order, "_k")
    wins = real & (F.row_number().over(by_quotient) <= F.col("_left"))
    return (tried.withColumn("_wins", wins.cast("long"))
            .groupBy(*units.columns, "_sure").agg(F.sum("_wins").alias("_more"))
            .withColumn(quota, F.col("_sure") + F.col("_more")).drop("_sure", "_more"))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source: ``source, source_size, target`` in words.

    Sources in code-point order, null last, take the ``weights`` in turn. Together the
    targets equal the size of all sources; none exceeds ``most`` times its source, and
    what a source cannot take is shared among the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(most))
    full_first = W.orderBy("_fill", F.col("source").asc_nulls_last())
    levels = (
        sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   (F.pmod(place, F.lit(len(weights))) + 1).cast("int")))
        .withColumns({"_cap": cap, "_fill": cap / F.col("_weight")})
        .withColumn("_rest", F.sum("source_size").over(W.partitionBy())
                    - F.coalesce(F.sum("_cap").over(full_first.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_level", F.col("_rest") / F.sum("_weight").over(full_first.rowsBetween(0, W.unboundedFollowing)))
    )
    # Sources filled to their cap come first; the first other one has the common level.
    common = F.min_by(F.when(F.col("_fill") > F.col("_level"), F.col("_level")),
                      F.when(F.col("_fill") > F.col("_level"), F.col("_fill"))).over(W.partitionBy())
    return levels.withColumn("_common", common).select(
        "source", "source_size",
        F.when(F.col("_fill") <= F.col("_level"), F.col("_cap"))
        .otherwise(F.col("_weight") * F.col("_common")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, block_words: int = 16,
                shard_words: int = 1 << 20, most_shards: int = 4096, seed: int = 0) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken``.

    ``docs`` has ``doc_id, text, source``. ``size`` counts words, ``taken`` the words the
    mix takes, repeats counted, at most ``most`` times ``size``. A null text has size 0
    and nothing taken; a null source is a source of its own. Rerunning gives the same
    mix. Rows repeated with the same id are documents of their own.
    """
    sizes = checkpointed(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    shard_count = F.least(F.lit(most_shards), F.ceil(F.col("source_size") / shard_words) + 1).cast("long")
    blocks = F.round(F.sum("source_size").over(W.partitionBy()) / block_words).cast("long")
    sources = source_targets(sizes, weights, most).withColumns({"_blocks": blocks, "_shards": shard_count})
    sources = checkpointed(apportion(sources, [], ["source"], "target", "_blocks", "_quota"))
    placed = (
        sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_shards")))
    )
    shards = apportion(
        placed.groupBy("source", "_shard", "_quota").agg(F.sum("size").alias("_words")),
        ["source"], ["_shard"], "_words", "_quota", "_shard_quota",
    ).select(F.col("source").alias("_source"), F.col("_shard").alias("_in"), "_words", "_shard_quota")
    ring = W.partitionBy("source", "_shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    words = F.greatest(F.col("_words"), F.lit(1))
    take = F.least(F.col("_shard_quota") * block_words, F.col("_words") * most)
    first = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "_shard"), F.ceil(words / block_words)) * block_words

    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("_end"), high) - F.greatest(F.col("_end") - F.col("size"), low))

    return (
        placed.withColumn("_end", F.sum("size").over(ring.rowsBetween(W.unboundedPreceding, 0)))
        .drop("_source", "_quota")
        .join(shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_in")))
        .withColumns({"_turns": F.floor(take / words), "_rest": F.pmod(take, words), "_first": first})
        .select("doc_id", "size", "source_size", "target",
                (F.col("size") * F.col("_turns")
                 + overlap(F.col("_first"), F.col("_first") + F.col("_rest"))
                 + overlap(F.lit(0), F.col("_first") + F.col("_rest") - F.col("_words"))).cast("long").alias("taken"))
    )
