"""Approximate nearest neighbours by cosine with a neighbour graph.

The graph links each vector with its nearest ones known so far. It starts from blocks
of vectors that share a nearest pivot, and is improved by neighbour descent: in every
round the neighbours of a vector, in either direction, are compared with each other,
because neighbours of neighbours are likely neighbours. Queries walk the graph greedily: a
pool of the best vectors seen is opened, their neighbours join it, until nothing new is
near enough.

Equal vectors are one node, so a vector with many copies is no hub. Vectors travel with their
original components and are compared in double precision, so near-equal ones are told apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from postlens.llm.frames import checkpointed, map_columns

LINKS = "src long, dst long, near double"


def _units(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows, scaled to length 1."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can take part.

    Left out are vectors that are null, zero or hold null or non-finite components, and those
    whose length is not the most common one.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd
                         & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    common = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("embedding") == (common.n if common else 0))


def _best(links: DataFrame, of: str, k: int, order: list[Column]) -> DataFrame:
    place = F.row_number().over(W.partitionBy(of).orderBy(*order))
    return links.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")


def _merged(links: DataFrame, k: int) -> DataFrame:
    return _best(links.groupBy("src", "dst").agg(F.max("near").alias("near")), "src", k, [F.desc("near"), F.col("dst")])


def starting_links(nodes: DataFrame, count: int, k: int, block_rows: int, tables: int, most_pivots: int) -> DataFrame:
    """Best links inside blocks of vectors with a common pivot; each vector is in two blocks a table.

    Pivots are a seeded sample of at most ``most_pivots`` vectors. Blocks that are larger than
    wanted are split at random, which later rounds make good.
    """
    if not count:
        return nodes.sparkSession.createDataFrame([], LINKS)
    n_pivots = max(1, min(most_pivots, 2 * count // block_rows))
    order = F.xxhash64(F.lit(1), "id")
    picked = nodes.orderBy(order, "id").limit(n_pivots * tables).select("embedding").toArrow()
    pivots = _units(picked["embedding"].combine_chunks()).astype(np.float32)

    kind = nodes.schema["embedding"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _units(batch.column(1)).astype(np.float32)
            for table in range(tables):
                own = units @ pivots[table::tables].T
                for k in range(min(2, own.shape[1])):
                    yield {"block": own.argmax(axis=1) * tables + table, "id": batch.column(0),
                           "embedding": batch.column(1)}
                    own[np.arange(len(own)), own.argmax(axis=1)] = -np.inf

    def compare(table: pa.Table) -> pa.Table:
        ids, units = table["id"].to_numpy(), _units(table["embedding"].combine_chunks())
        out = []
        for low in range(0, len(ids), 1024):
            near = units[low:low + 1024] @ units.T
            near[np.arange(len(near)), np.arange(low, low + len(near))] = -np.inf
            few = min(k, len(ids) - 1)
            at = np.argpartition(-near, few - 1, axis=1)[:, :few] if few else np.zeros((len(near), 0), int)
            out.append((np.repeat(ids[low:low + 1024], few), ids[at].ravel(), np.take_along_axis(near, at, 1).ravel()))
        return pa.table(dict(zip(("src", "dst", "near"), map(np.concatenate, zip(*out)))))

    dealt = checkpointed(map_columns(nodes.select("id", "embedding"), deal, f"block long, id long, embedding {kind}"))
    # At most ``tables * most_pivots`` counts; they say how often to split a block.
    parts = {r.block: -(-r["count"] // (2 * block_rows)) for r in dealt.groupBy("block").count().collect()}
    large = {b: n for b, n in parts.items() if n > 1}
    split = F.lit(0)
    if large:
        sizes = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])
        split = F.pmod(F.xxhash64("id", "block"), F.coalesce(sizes[F.col("block")], F.lit(1)))
    return dealt.withColumn("part", split.cast("int")).groupBy("block", "part").applyInArrow(compare, LINKS)


def compared_neighbours(links: DataFrame, nodes: DataFrame, k: int, back: int) -> DataFrame:
    """Links between neighbours of the same vector that are nearer than the worst link of their source."""
    turned = _best(links.select(F.col("dst").alias("hub"), F.col("src").alias("id"), "near"), "hub", back,
                   [F.desc("near"), F.col("id")])
    met = links.select(F.col("src").alias("hub"), F.col("dst").alias("id")).union(turned.select("hub", "id")).distinct()
    worst = links.groupBy("src").agg(F.min("near").alias("worst"), F.count(F.lit(1)).alias("n"))
    known = nodes.join(worst.withColumnRenamed("src", "id"), "id", "left").select(
        "id", "embedding", F.when(F.col("n") >= k, F.col("worst")).otherwise(F.lit(-2.0)).alias("worst"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            out = []
            all_ids, all_worst = (batch.column(c).flatten().to_numpy() for c in ("ids", "worst"))
            all_units = _units(batch.column("vectors").flatten()) if len(all_ids) else np.zeros((0, 0))
            ends = np.cumsum(pc.list_value_length(batch.column("ids")).to_numpy())
            for low, high in zip([0, *ends], ends):
                ids, x = all_ids[low:high], all_units[low:high]
                near = x @ x.T
                np.fill_diagonal(near, -np.inf)
                a, b = np.nonzero(near > all_worst[low:high, None])
                out.append((ids[a], ids[b], near[a, b]))
            if out:
                yield dict(zip(("src", "dst", "near"), map(np.concatenate, zip(*out))))

    # A vector has at most k + back neighbours here, so its list is small.
    lists = (met.join(known, "id").groupBy("hub")
             .agg(F.collect_list(F.struct("id", "embedding", "worst")).alias("all"))
             .select(F.col("all.id").alias("ids"), F.col("all.embedding").alias("vectors"), F.col("all.worst").alias("worst")))
    return map_columns(lists, compare, LINKS)


def build_graph(nodes: DataFrame, k: int = 20, back: int = 10, block_rows: int = 4096, tables: int = 4,
                most_pivots: int = 16_384, settled: float = 0.002) -> DataFrame:
    """The graph's links ``src, dst, near``, ``k`` from each node.

    Rounds of neighbour descent go on until the mean nearness grows by less than the share
    ``settled`` in a round. ``back`` is the number of links followed backwards from a node.
    """
    links = checkpointed(_merged(starting_links(nodes, nodes.count(), k, block_rows, tables, most_pivots), k))
    total = links.agg(F.sum("near")).first()[0] or 0.0
    while total:
        links = checkpointed(_merged(links.union(compared_neighbours(links, nodes, k, back)), k))
        before, total = total, links.agg(F.sum("near")).first()[0]
        if total - before <= settled * abs(before):
            break
    return links


def scored_pairs(pairs: DataFrame, starts: DataFrame, nodes: DataFrame, n_starts: int, n_nodes: int,
                 start_rows: int = 4096, node_rows: int = 32_768) -> DataFrame:
    """``query, dst, near`` of the different ``pairs`` (``query, dst, worst``) that are at least as near as ``worst``.

    Pairs and vectors meet in the cells of a grid, so a vector travels once for each row or
    column of the grid and not with every pair.
    """
    across = -(-n_starts // start_rows)
    down = max(-(-n_nodes // node_rows), min(12, -(-n_nodes // 512)))
    row, column = (lambda c: F.pmod(F.xxhash64(c), F.lit(across))), (lambda c: F.pmod(F.xxhash64(c), F.lit(down)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = nodes.join(starts, "id", "left_semi").select(
        row("id").alias("row"), every(down).alias("column"), F.lit(True).alias("asks"), "id", "embedding")
    held = nodes.select(every(across).alias("row"), column("id").alias("column"), F.lit(False).alias("asks"), "id",
                        "embedding")

    def score(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
        sides = []
        for side, name in ((vectors.filter(vectors["asks"]), "query"), (vectors.filter(pc.invert(vectors["asks"])), "dst")):
            side = side.sort_by("id")
            sides.append((side["id"].to_numpy(), side["embedding"].combine_chunks(), pairs[name].to_numpy()))
        (queries, own, query), (ids, units, dst) = sides
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(query):
            own, units, worst = _units(own), _units(units), np.zeros(len(queries))
            at = np.searchsorted(queries, query)
            worst[at] = pairs["worst"].to_numpy()
            a, b = np.divmod(np.unique(at * len(ids) + np.searchsorted(ids, dst)), len(ids))
            for low in range(0, len(a), 65_536):
                x, y = a[low:low + 65_536], b[low:low + 65_536]
                near = np.einsum("ij,ij->i", own[x], units[y])
                good = near >= worst[x]
                out.append((queries[x[good]], ids[y[good]], near[good]))
        return pa.table(dict(zip(("query", "dst", "near"), map(np.concatenate, zip(*out)))))

    dealt = pairs.withColumns({"row": row("query"), "column": column("dst")})
    return (dealt.groupBy("row", "column").cogroup(asked.union(held).groupBy("row", "column"))
            .applyInArrow(score, "query long, dst long, near double"))


def walk_graph(starts: DataFrame, links: DataFrame, nodes: DataFrame, pool: int = 400) -> DataFrame:
    """``query, dst, near``: the ``pool`` nearest nodes found from each node in ``starts`` (``id``), itself among them.

    In every round the nodes that are new in a pool are opened, and their neighbours join it if
    they are near enough. The walk ends when a round brings no new node into any pool.
    """
    n_starts, n_nodes = starts.count(), nodes.count()
    best = W.partitionBy("query").orderBy(F.desc("near"), "dst")
    seen = starts.select(F.col("id").alias("query"), F.col("id").alias("dst"), F.lit(1.0).alias("near"),
                         F.lit(False).alias("open"), F.lit(-2.0).alias("worst"))
    while not (seen := checkpointed(seen)).where(~F.col("open")).isEmpty():
        pairs = (seen.where(~F.col("open")).select("query", F.col("dst").alias("src"), "worst")
                 .join(links.select("src", "dst"), "src").select("query", "dst", "worst"))
        found = scored_pairs(pairs, starts, nodes, n_starts, n_nodes)
        merged = (seen.select("query", "dst", "near", F.lit(True).alias("open"))
                  .union(found.withColumn("open", F.lit(False))).repartition("query")
                  .groupBy("query", "dst").agg(F.max("near").alias("near"), F.bool_or("open").alias("open")))
        kept = merged.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= pool)
        full = F.max("_place").over(W.partitionBy("query")) == pool
        seen = kept.withColumn("worst", F.when(full, F.min("near").over(W.partitionBy("query"))).otherwise(-2.0)).drop("_place")
    return seen.select("query", "dst", "near")


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, pool: int = 400, **graph: int) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``vectors`` where ``queries`` holds.

    ``vectors`` has ``vec_id, embedding``. Returns ``query_id, rank, vec_id, score``: ranks from
    1, the largest cosine first, ties to the smaller ``vec_id``; the query itself is left out.
    See ``usable`` for the vectors that take no part. A larger ``pool`` finds more of the true
    neighbours, in more time.
    """
    kept = checkpointed(usable(vectors))
    nodes = checkpointed(kept.groupBy("embedding").agg(F.min("vec_id").alias("id")).select("id", "embedding"))
    links = build_graph(nodes, **graph)
    named = checkpointed(kept.withColumn("asks", queries).join(nodes, "embedding").select("vec_id", "id", "asks"))
    starts = named.where("asks").select(F.col("vec_id").alias("query_id"), F.col("id").alias("query"))
    # Of equal vectors only the first k + 1 can be among the k nearest of any.
    copies = _best(named, "id", k + 1, [F.col("vec_id")]).select(F.col("id").alias("dst"), "vec_id")
    near = walk_graph(starts.select(F.col("query").alias("id")).distinct(), links, nodes, max(pool, k + 1))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    # The pool's order is the result's, so no more than its first k + 1 nodes, the query's own among them, can win.
    return (_best(near, "query", k + 1, [F.desc("near"), F.col("dst")]).join(starts, "query").join(copies, "dst")
            .where(F.col("vec_id") != F.col("query_id")).withColumnRenamed("near", "score")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
