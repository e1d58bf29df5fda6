"""Near-duplicate texts by counting equal MinHash coordinates, confirmed on whole shingle sets.

A text's signature holds, for each of many hash functions, the smallest hash of its
shingles. Two texts agree on a coordinate with a probability equal to the Jaccard
similarity of their shingle sets, so texts over a similarity limit agree on nearly as large
a share of the coordinates.

Each distinct shingle set is posted under its coordinate values, as in an inverted index.
Texts that must agree on m of k coordinates also meet in the k - m + 1 rarest values of
each, so only those lists are merged; the long lists of values that common passages
produce are skipped, and their agreement is counted on the signatures. Pairs with enough
equal coordinates are confirmed on their whole sets.

A list is still long where very many texts resemble each other. Such lists are joined to
clusters, which are compared in blocks of bounded size over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.frames import checkpointed, map_columns
from postlens.operators.graph import connected_components

POSTED, COUNTED = 32, 128
_draw = np.random.default_rng(42)
FACTORS = _draw.integers(0, 2**63, COUNTED, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _draw.integers(0, 2**64, COUNTED, np.uint64)


@cache
def least_matches(coordinates: int, percent: int, missed: float = 2e-6) -> int:
    """Equal coordinates that all but a share ``missed`` of the pairs at ``percent`` similarity reach."""
    p, below = percent / 100, 0.0
    for m in range(coordinates + 1):
        below += comb(coordinates, m) * p**m * (1 - p)**(coordinates - m)
        if below > missed:
            return m
    return coordinates


def shingle_set(text: bytes, shingle: int = 4, size: int = 1 << 20) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; fewer words make one shingle.

    Words are cut at ASCII white space with A-Z in lower case, ``size`` bytes at a time.
    """
    digest, found = xxhash.xxh64_intdigest, []
    before = np.empty(0, np.uint64)
    low = 0
    while low < len(text):
        high = low + size
        while high < len(text) and not text[high:high + 1].isspace():
            high += 1
        words = list(map(digest, text[low:high].lower().split()))
        hashes = np.concatenate([before, np.array(words, np.uint64)])
        if len(hashes) >= shingle:
            found.append(_chained([hashes[k:len(hashes) - shingle + 1 + k] for k in range(shingle)]))
            before = hashes[len(hashes) - shingle + 1:]
        else:
            before = hashes
        low = high
    if not found and len(before):
        found = [_chained(before[:, None])]
    return np.unique(np.concatenate(found)) if found else before


def _chained(words: list[np.ndarray] | np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes, given column by column."""
    total = np.full(len(words[0]), len(words), np.uint64)
    for column in words:
        total = (total ^ column) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def signature(hashes: np.ndarray) -> np.ndarray:
    least = np.full(COUNTED, 2**32 - 1, np.uint64)
    for low in range(0, len(hashes), 4096):
        part = hashes[low:low + 4096, None] * FACTORS
        part += SHIFTS
        part >>= np.uint64(32)
        np.minimum(least, part.min(axis=0), out=least)
    return least


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, n_shingles, digest, posted, counted`` for each row: its set's size, name and coordinates.

    ``posted`` holds the first coordinates whole, ``counted`` one byte of every coordinate.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                rows = []
                for text in whole.column(1).slice(low, 500):
                    hashes = shingle_set(text.as_py() or b"", shingle)
                    least = signature(hashes)
                    tokens = (np.arange(POSTED, dtype=np.int64) << 32) | least[:POSTED].astype(np.int64)
                    rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), tokens.tolist() if len(hashes) else [],
                                 least.astype(np.uint8).tobytes()))
                yield dict(zip(("n_shingles", "digest", "posted", "counted"), zip(*rows))) | {
                    "doc_id": whole.column(0).slice(low, 500)}

    return map_columns(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), run,
                       "doc_id long, n_shingles long, digest binary, posted array<long>, counted binary")


def rare_postings(sets: DataFrame, matches: int) -> DataFrame:
    """``value, listed, node, counted``: each set under the rarest of its values that it must share.

    ``listed`` is the length of the value's list. Values of a single set meet nothing and
    are left out, but take places among the rarest.
    """
    posted = sets.select("node", F.explode("posted").alias("value"))
    shared = posted.groupBy("value").agg(F.count(F.lit(1)).alias("listed")).where(F.col("listed") > 1)
    rare = (posted.join(shared, "value").groupBy("node")
            .agg(F.array_sort(F.collect_list(F.struct("listed", "value"))).alias("lists"))
            # The values of this set alone, POSTED less the shared ones, come first.
            .select("node", F.slice("lists", 1, F.greatest(F.lit(0), F.size("lists") - (matches - 1))).alias("lists"))
            .where(F.size("lists") > 0))
    return (rare.join(sets.select("node", "counted"), "node")
            .select("node", "counted", F.explode("lists").alias("of")).select("of.value", "of.listed", "node", "counted"))


def merge_lists(postings: DataFrame, matches: int) -> DataFrame:
    """Pairs ``a, b`` of sets that share a list and at least ``matches`` coordinates."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for values, nodes, coordinates in _whole_lists(batches):
            here, shift = np.arange(len(values)), 1
            while len(here := here[here + shift < len(values)]) and len(here := here[values[here] == values[here + shift]]):
                for low in range(0, len(here), 100_000):
                    a = here[low:low + 100_000]
                    a = a[(coordinates[a] == coordinates[a + shift]).sum(axis=1) >= matches]
                    yield {"a": nodes[a], "b": nodes[a + shift]}
                shift += 1

    ordered = postings.select("value", "node", "counted").repartition("value").sortWithinPartitions("value", "node")
    return map_columns(ordered, merge, "a long, b long").distinct()


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Values, sets and coordinates of sorted postings; no list is split between two yields."""
    held: pa.Table | None = None

    def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (table["value"].to_numpy(), table["node"].to_numpy(),
                np.frombuffer(b"".join(table["counted"].to_pylist()), np.uint8).reshape(-1, COUNTED))

    for batch in batches:
        if batch.num_rows:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            values = held["value"].to_numpy()
            cut = int(np.searchsorted(values, values[-1]))
            if cut:
                yield columns(held.slice(0, cut))
                held = held.slice(cut)
    if held is not None:
        yield columns(held)


def whole_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``node, hashes`` of the ``wanted`` sets (``doc_id, digest, node``), read again from their documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                sets = [shingle_set(t.as_py() or b"", shingle).tobytes() for t in batch.column(0).slice(low, 500)]
                yield {"digest": list(map(xxhash.xxh3_128_digest, sets)), "hashes": sets}

    texts = docs.join(wanted, "doc_id", "left_semi").select(F.col("text").cast("binary"))
    # Ids may repeat with other texts, so sets are picked by their digest as well.
    return (map_columns(texts, run, "digest binary, hashes binary").join(wanted.select("digest", "node"), "digest")
            .select("node", "hashes").dropDuplicates(["node"]))


def confirm_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose whole sets are at least ``percent`` alike."""
    def alike(x: np.ndarray, y: np.ndarray) -> bool:
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            return False
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * shared >= percent * (len(x) + len(y) - shared)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            good = [alike(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64))
                    for x, y in zip(batch.column(2), batch.column(3))]
            yield {"a": batch.column(0).filter(pa.array(good, pa.bool_())), "b": batch.column(1).filter(pa.array(good, pa.bool_()))}

    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("y")), "b"))
    return map_columns(both.select("a", "b", "x", "y"), check, "a long, b long")


def link_clusters(members: DataFrame, sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Links ``a, b`` that join all sets of a cluster (``cluster, node``) that are alike.

    A cluster is dealt to blocks of about ``block`` sets, and each two blocks are compared in
    a task of their own. A set's shingles are looked up among all others' at once.
    """
    sizes = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = (members.join(sizes, "cluster").join(sets, "node")
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "node", "hashes"))

    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(h.as_buffer(), np.uint64) for h in table["hashes"]]
        block, nodes = table["own"].to_numpy(), table["node"].to_numpy()
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]
        group, held = np.arange(len(sets)), np.zeros(shingles.max() + 1, bool)
        left, right = [], []
        within = block.min() == block.max()
        for k in np.flatnonzero(block == block.min()):
            own = shingles[starts[k]:starts[k] + sizes[k]]
            held[own] = True
            shared = np.add.reduceat(held[shingles], starts, dtype=np.int64)
            held[own] = False
            near = 100 * shared >= percent * (sizes + sizes[k] - shared)
            near &= (np.arange(len(sets)) > k) if within else (block != block[k])
            for other in np.flatnonzero(near & (group != group[k])):
                if group[other] != group[k]:
                    group[group == group[other]] = group[k]
                    left.append(k)
                    right.append(other)
        return pa.table({"a": nodes[np.array(left, int)], "b": nodes[np.array(right, int)]})

    return dealt.groupBy("cluster", "low", "high").applyInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle: int = 4, percent: int = 80, longest_list: int = 256,
                          block: int = 512) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    Documents are linked if their sets of distinct word shingles share ``percent`` of all
    shingles that either has; ``component_id`` is the smallest ``doc_id`` that links reach,
    the row's own included. Documents without words are linked with nothing. Rows without
    id get the component of a row with the same set, or null, and link nothing themselves.

    Lists of more than ``longest_list`` sets are compared as clusters, in blocks of about
    ``block`` sets. A pair at the similarity limit is missed with a probability of a few
    millionths, if it agrees on unusually few coordinates.
    """
    spark = docs.sparkSession
    found = checkpointed(signatures(docs, shingle))
    sets = checkpointed(found.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)).groupBy("digest")
                        .agg(F.min("doc_id").alias("doc_id"), F.first("posted").alias("posted"),
                             F.first("counted").alias("counted"))
                        .withColumn("node", F.monotonically_increasing_id()))
    postings = checkpointed(rare_postings(sets, least_matches(POSTED, percent)))
    pairs = checkpointed(merge_lists(postings.where(F.col("listed") <= longest_list), least_matches(COUNTED, percent)))
    long = postings.where(F.col("listed") > longest_list).select("value", "node")
    first = long.groupBy("value").agg(F.min("node").alias("src"))
    clusters = (connected_components(spark, long.join(first, "value").select("src", F.col("node").alias("dst")))
                .select(F.col("component_id").alias("cluster"), F.col("user_id").alias("node")))
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(clusters.select("node")).distinct()
    full = checkpointed(whole_sets(docs, sets.select("doc_id", "digest", "node").join(wanted, "node"), shingle))
    links = checkpointed(confirm_pairs(pairs, full, percent).union(link_clusters(clusters, full, percent, block))
                         .toDF("src", "dst"))
    linked = connected_components(spark, links).select(F.col("user_id").alias("node"), F.col("component_id").alias("component"))
    named = checkpointed(sets.select("node", "digest", "doc_id").join(linked, "node", "left")
                         .withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = named.join(smallest, "component").select("digest", "component_id")
    return (found.select("doc_id", "n_shingles", "digest").join(names, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
