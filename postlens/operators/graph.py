"""Iterative graph algorithms over the mention graph, written as DataFrame joins.

Each round is a join of the edge table with the current per-node values followed by a
grouped aggregation on the target node. The aggregation combines map-side, so a node
mentioned by millions of accounts is reduced before the shuffle.

The edge table, the largest input, is hash-partitioned by its source node once and
kept in executor memory and disk for all rounds; the join then reads it in place and
only the per-node values (one row per node) are shuffled each round. A lost cached
block is rebuilt from the edge table's short lineage. Per-node values are
checkpointed every round to the cluster's checkpoint folder (``spark.checkpoint.dir``):
this cuts the lineage that would otherwise grow with the number of rounds, and a lost
executor recomputes at most one round. (Caching rounds instead does not work: each
round's plan refers to the previous one twice, so uncut plans double every round.)
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import checkpoint_root, run_folder


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read from there, so that its size is known.

    A checkpoint keeps the size that the optimizer guessed, for a join the product of both
    sides. Over many rounds of joins that number alone outgrows the driver's memory.
    """
    path = run_folder(df.sparkSession, "edges")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _partitioned_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-partitioned on ``key`` into the session's shuffle partitions, kept for reuse."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).persist(StorageLevel.MEMORY_AND_DISK)


def weighted_pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85,
                      tol: float = 1e-6) -> DataFrame:
    """PageRank over ``src, dst, weight`` edges (self-loops dropped): ``user_id, rank``.

    r(v) = (1 - d)/N + d * (sum over u->v of r(u) w(u,v)/W(u) + sum over sinks u of r(u)/N).
    Iterates until no score changes by more than ``tol`` times its value in a round;
    the distance to the fixed point is then below tol * d / (1 - d) relative.
    """
    checkpoint_root(spark)
    e = edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"))
    out_weight = e.groupBy("src").agg(F.sum("weight").alias("total"))
    links = _partitioned_by(
        e.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("total")).alias("p")),
        "src",
    )
    nodes = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    n = nodes.count()
    if n == 0:
        links.unpersist()
        return spark.createDataFrame([], "user_id BIGINT, rank DOUBLE")
    sources = out_weight.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = _checkpoint(
        nodes.join(sources, "id", "left")
        .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                F.lit(1.0 / n).alias("rank"))
    )
    sink_mass = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        contrib = (
            links.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * sink_mass / n
        new = _checkpoint(
            ranks.select("id", "has_out", F.col("rank").alias("old"))
            .join(contrib, "id", "left")
            .select("id", "has_out", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"),
                    "old")
        )
        change, sink_mass = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(F.lit(0.0))),
        ).first()
        ranks = new.drop("old")
        if change is None or change <= tol:
            break
    links.unpersist()
    return ranks.select(F.col("id").alias("user_id"), "rank")


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Undirected components of ``src, dst`` edges: ``user_id, component_id, component_size``.

    Each round contracts the graph: every node joins the neighbour (or itself) that comes
    first in a hashed order drawn anew for the round, then the one that neighbour joined,
    and edges inside a merged node disappear. A long chain shrinks by a constant factor a
    round, and a hub with all its leaves becomes one node at once. Minima are combined
    map-side, and a hub's edges are only ever joined with one row per node, which adaptive
    execution splits over tasks. ``component_id`` is the component's smallest node.
    """
    checkpoint_root(spark)
    pairs = edges.select("src", "dst")
    nodes = pairs.select(F.col("src").alias("id")).union(pairs.select(F.col("dst").alias("id"))).distinct()
    labels = _checkpoint(nodes.select("id", F.col("id").alias("label")))
    links = _written(pairs.where(F.col("src") != F.col("dst"))
                        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    round_no = 0
    while not links.isEmpty():
        def place(node: str, seed: int = round_no) -> Column:
            return F.struct(F.xxhash64(F.lit(seed), node).alias("h"), F.col(node).alias("node"))

        first = (
            links.select("src", place("dst").alias("to"))
            .union(links.select(F.col("dst").alias("src"), place("src").alias("to")))
            .groupBy("src").agg(F.min("to").alias("to"))
            .select("src", F.least("to", place("src"))["node"].alias("to"))
        )
        first = _checkpoint(first)
        joins = _checkpoint(first.join(first.select(F.col("src").alias("to"), F.col("to").alias("next")), "to")
                            .select("src", F.col("next").alias("to")))
        links = _written(
            links.join(joins.withColumnRenamed("to", "a"), "src").drop("src")
            .join(joins.select(F.col("src").alias("dst"), F.col("to").alias("b")), "dst")
            .where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())
        labels = _checkpoint(
            labels.join(joins.select(F.col("src").alias("label"), "to"), "label", "left")
            .select("id", F.coalesce("to", "label").alias("label")))
        round_no += 1
    sizes = labels.groupBy("label").agg(
        F.min("id").alias("component_id"), F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("user_id"), "component_id", "component_size")


def label_propagation(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Communities of a weighted undirected graph: ``node, community, community_size``.

    ``community`` is the smallest node of the community.

    ``edges`` holds ``src, dst, weight`` once per pair. A node wants the label with the
    largest total edge weight among its neighbours (ties to the smallest label), where its
    own label counts as one more neighbour of weight 1. Each round, of the nodes that want
    another label about half, picked by a hash seeded with the round number, take it. A
    move on its own always adds weight inside communities, so moves come to an end; rounds
    go on until no node wants another label. Scores are summed per (node, label) with
    map-side combining, so a hub is never gathered in one task.
    """
    checkpoint_root(spark)
    e = edges.select("src", "dst", "weight")
    both = _partitioned_by(
        e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight")),
        "src",
    )
    nodes = both.select(F.col("src").alias("id")).distinct()
    labels = _checkpoint(nodes.select("id", F.col("id").alias("label")))
    round_no, wanting = 0, 1
    while wanting:
        offers = (
            both.join(labels.select(F.col("id").alias("src"), "label"), "src")
            .select(F.col("dst").alias("id"), "label", "weight")
            .unionByName(labels.select("id", "label", F.lit(1.0).alias("weight")))
            .groupBy("id", "label").agg(F.sum("weight").alias("score"))
        )
        best = offers.groupBy("id").agg(
            F.min_by("label", F.struct((-F.col("score")).alias("s"), F.col("label"))).alias("best"))
        # Only a hashed half of the nodes may move in a round, so two neighbours rarely
        # swap labels at the same time (the flip-flop of fully synchronous updates).
        picked = F.pmod(F.xxhash64(F.col("id"), F.lit(round_no)), F.lit(2)) == 0
        wants = F.col("best") != F.col("label")
        new = _checkpoint(
            labels.join(best, "id")
            .select("id", F.when(picked & wants, F.col("best")).otherwise(F.col("label")).alias("label"),
                    wants.alias("wants"))
        )
        wanting = new.where(F.col("wants")).count()
        labels = new.drop("wants")
        round_no += 1
    both.unpersist()
    # A label can outlive its own node, so each community is named by its smallest member.
    names = labels.groupBy("label").agg(
        F.min("id").alias("community"), F.count(F.lit(1)).alias("community_size"))
    return labels.join(names, "label").select(F.col("id").alias("node"), "community", "community_size")
