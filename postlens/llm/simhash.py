"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

A text's fingerprint has one bit for each bit of a 64-bit hash: the majority over the
hashes of its word shingles. Texts whose fingerprints differ in few bits are linked.

Fingerprints that differ in at most d bits agree on three of d + 3 blocks of bits, so each
distinct fingerprint is dealt out once per choice of three blocks. Where fingerprints
meet, their precomputed distances to many reference fingerprints are compared first: by
the triangle inequality a pair is too far apart if any of these differ by more than d.
Only the survivors are verified bit by bit. A meeting place reports the links that join
something new, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.frames import checkpointed, map_columns, with_text_results
from postlens.operators.graph import connected_components

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority bits of XXH64 over the text's word shingles, as a signed 64-bit integer; 0 without words.

    Words are cut at ASCII white space with A-Z in lower case; a text of fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends])[:n].tolist()
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[-n:] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > n
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, bits`` for each row of ``docs``."""
    return with_text_results(docs, lambda texts: {"bits": [fingerprint(t, shingle) for t in texts]},
                             "bits long", ["doc_id"])


def near_pairs(bits: np.ndarray, place: np.ndarray, distance: int, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that link all fingerprints within ``distance`` of each other at the same place.

    Equal places lie next to each other. A pair already joined through others may be left out.
    """
    table = np.bitwise_count(bits[:, None] ^ pivots).astype(np.int8)
    group = np.arange(len(bits))
    left, right = [], []
    here, shift = np.arange(len(bits)), 1
    while True:
        here = here[here + shift < len(bits)]
        here = here[place[here] == place[here + shift]]
        if not len(here):
            break
        a = here[group[here] != group[here + shift]]
        a = a[(np.abs(table[a] - table[a + shift]) <= distance).all(axis=1)]
        a = a[np.bitwise_count(bits[a] ^ bits[a + shift]) <= distance]
        if len(a):
            left.append(a)
            right.append(a + shift)
            low, high = np.minimum(group[a], group[a + shift]), np.maximum(group[a], group[a + shift])
            np.minimum.at(group, high, low)
            while (group != group[group]).any():
                group = group[group]
        shift += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (here, here)


def link_fingerprints(found: DataFrame, distance: int = 3, references: int = 16) -> DataFrame:
    """Links ``src, dst`` between the smallest ids of distinct fingerprints at most ``distance`` bits apart.

    ``found`` has ``doc_id, bits``.
    """
    cuts = np.linspace(0, 64, distance + 4).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = np.array([sum(c) for c in combinations(blocks, 3)], np.uint64)
    pivots = np.random.default_rng(SEED).integers(0, 2**64, references, np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            bits = batch.column(0).to_numpy().view(np.uint64)
            for k, mask in enumerate(masks):
                yield {"choice": np.full(len(bits), k, np.int8), "part": (bits & mask).view(np.int64),
                       "bits": batch.column(0), "doc_id": batch.column(1)}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                columns = [c.to_numpy() for c in batch.columns]
                held = columns if held is None else [np.concatenate(c) for c in zip(held, columns)]
                # The last place may go on in the next batch.
                whole = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
                cut = whole[-1] + 1 if len(whole) else 0
            else:
                cut = 0 if held is None else len(held[0])
            if cut:
                choice, part, bits, ids = (c[:cut] for c in held)
                held = [c[cut:] for c in held]
                new = np.concatenate([[True], (choice[1:] != choice[:-1]) | (part[1:] != part[:-1])])
                a, b = near_pairs(bits.view(np.uint64), np.cumsum(new), distance, pivots)
                yield {"src": ids[a], "dst": ids[b]}

    distinct = found.where(F.col("doc_id").isNotNull()).groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
    dealt = map_columns(distinct, deal, "choice tinyint, part long, bits long, doc_id long")
    return map_columns(dealt.repartition("choice", "part").sortWithinPartitions("choice", "part"),
                       meet, "src long, dst long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def group_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, bits, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links reach from the row, its own
    included. Texts without words have fingerprint 0 and are linked like any other; a row
    without id gets the component of its fingerprint's other rows, or null.
    """
    found = checkpointed(fingerprints(docs, shingle))
    components = connected_components(docs.sparkSession, link_fingerprints(found, distance))
    first = (found.groupBy("bits").agg(F.min("doc_id").alias("first"))
             .join(components.select(F.col("user_id").alias("first"), "component_id"), "first", "left")
             .select("bits", F.coalesce("component_id", "first").alias("component_id")))
    return found.join(first, "bits").select("doc_id", "bits", "component_id")
