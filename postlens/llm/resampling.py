"""Choosing documents that look like a target collection, by importance resampling.

A text's features are its words and runs of neighbouring words, hashed into buckets. A
bucket's gain says how much more often its features occur in the target texts than in the
documents. A document's weight is the mean gain of its features; random noise of the
Gumbel distribution on top makes the highest scores a draw without replacement in
proportion to the exponential of the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.frames import map_columns, with_text_results
from postlens.operators.ranking import rank_all

#: For each byte: lower case for A-Z; itself for digits, letters and all bytes of other scripts; else a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def word_lists(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The text's words in order, from about ``size`` bytes at a time."""
    low = 0
    while low < len(text):
        high = low + size
        while high < len(text) and WORD_BYTES[text[high]] != 32:
            high += 1
        yield text[low:high].translate(WORD_BYTES).split()
        low = high


def features(text: bytes, longest: int = 2) -> Iterator[tuple[int, list[int]]]:
    """Run length and checksums of all runs of 1 to ``longest`` words joined by one space, part by part.

    A run's checksum goes on from that of the run without its last word.
    """
    before: list[bytes] = []
    for new in word_lists(text):
        words = before + new
        sums = list(map(crc32, words))
        for length in range(1, longest + 1):
            if length > 1:
                sums = list(map(crc32, words[length - 1:], map(crc32, repeat(b" "), sums)))
            yield length, sums[max(0, len(before) - length + 1):]
        before = words[len(words) - longest + 1:] if longest > 1 else []


def count_features(docs: DataFrame, longest: int, buckets: int) -> dict[int, int]:
    """Features of all texts by bucket; each task sends at most one row a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, sums in features(text.as_py() or b"", longest):
                    total.update(s % buckets for s in sums)
        yield {"bucket": list(total), "n": list(total.values())}

    counts = map_columns(docs.select(F.col("text").cast("binary")), count, "bucket long, n long")
    return {r.bucket: r.n for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(found: dict[int, int], wanted: dict[int, int], buckets: int) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share of the targets over its share of the documents."""
    found_all, wanted_all = sum(found.values()) + buckets, sum(wanted.values()) + buckets
    return np.array([math.floor(1000 * math.log((wanted.get(b, 0) + 1) * found_all / ((found.get(b, 0) + 1) * wanted_all)))
                     for b in range(buckets)])


def resample(docs: DataFrame, targets: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs`` (``doc_id, text``).

    ``percent`` of the documents with at least ``least_words`` words are drawn; ``rank``
    numbers them by falling score, then rising ``doc_id``, and is null for all others.
    ``targets`` needs a column ``text``. Null texts have no words and weight 0. A score
    depends on ``doc_id`` and text alone: reruns agree, repeated rows score alike and are
    drawn each on its own, and rows without id share one noise value.
    """
    gains = bucket_gains(count_features(docs, longest, buckets), count_features(targets, longest, buckets), buckets)

    def weigh(texts: list[str | None]) -> dict:
        rows = []
        for text in texts:
            n = words = total = 0
            for length, sums in features((text or "").encode(), longest):
                n += len(sums)
                words += len(sums) if length == 1 else 0
                total += int(gains[np.array(sums, np.int64) % buckets].sum())
            rows.append((words, n, total // n if n else 0))
        return dict(zip(("n_words", "n_features", "weight"), zip(*rows)))

    weighed = with_text_results(docs, weigh, "n_words long, n_features long, weight long", ["doc_id"])
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0 ** 32)
    noise = F.floor(F.lit(-1000.0) * F.ln(-F.ln(chance)))
    scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                            (F.col("n_words") >= least_words).alias("enough"))
    ranked = rank_all(scored, [F.col("enough").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(),
                               F.col("weight"), F.col("n_features")])
    drawn = ranked.where("enough").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
