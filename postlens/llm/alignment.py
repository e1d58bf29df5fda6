"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut a text's bytes into tokens. Where both cut, the text falls into groups
of tokens that cover the same bytes. The cuts are found by divide and conquer: a common
cut near the middle splits the tokens into two halves, each handled alike, until a part
has no common cut inside. Tokens whose bytes overlap are linked, and links are counted over
all documents, which shows which ids of the two vocabularies correspond.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postlens.llm.frames import checkpointed, map_columns
from postlens.session import run_folder

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

#: The split pattern of the byte-level vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_vocabulary(path: str) -> dict[bytes, int]:
    """Ids by token bytes from the tokenizer file of a byte-level vocabulary, without special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Pieces spell each byte as one printable sign: itself if printable, else the next free sign from 256 on.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    byte_of = {chr(b if b in plain else next(free)): b for b in range(256)}
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte_of[s] for s in piece): k for piece, k in content["model"]["vocab"].items() if piece not in special}


def piece_ranks(pieces: SentencePieceProcessor, spelled: list[bytes]) -> tuple[dict[bytes, int], np.ndarray]:
    """Ranks for merging bytes to the pieces of a model, and each rank's piece id.

    Bytes first merge to signs, then signs to pieces, the highest score first. The beginning
    of a sign has the id -1: if it is left over, the model has no piece for the sign.
    """
    ids = {spelled[k]: k for k in range(len(spelled)) if not (pieces.is_byte(k) or pieces.is_control(k) or pieces.is_unknown(k))}
    signs = [b for b in ids if 1 < len(b) and len(b.decode()) == 1]
    order = [bytes([b]) for b in range(256)]
    order += sorted({sign[:k] for sign in signs for k in range(2, len(sign))}, key=len)
    order += signs
    order += sorted((b for b in ids if len(b.decode()) > 1), key=lambda b: -pieces.get_score(ids[b]))
    single = {spelled[k]: k for k in range(len(spelled)) if pieces.is_byte(k)}
    return {b: rank for rank, b in enumerate(order)}, np.array([ids.get(b, single.get(b, -1)) for b in order])


class TokenizerPair:
    """Encodes texts by a byte-level tokenizer (A) and a sentence-piece one (B).

    Merges of the byte-level vocabulary are ranked by id, so its ids serve as ranks. B merges
    pairs by score and falls back to bytes; its pieces hold spaces only in front. So the same
    fast merging serves for B, with ranks by score.
    """

    def __init__(self, byte_path: str, piece_path: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        ranks = byte_vocabulary(byte_path)
        self.encode_a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        pieces = SentencePieceProcessor(model_file=piece_path)
        self.encode_b = pieces.encode
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for spelled, k in ranks.items():
            self.bytes_a[k] = spelled
        self.bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(k) else p.replace("▁", " ").encode()
                        for k, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
        order, self.ids_b = piece_ranks(pieces, self.bytes_b)
        self.merge_b = tiktoken.Encoding("pieces", pat_str=" *[^ ]+| +", mergeable_ranks=order, special_tokens={}).encode_ordinary
        self.sizes_a, self.sizes_b = (np.array(list(map(len, b))) for b in (self.bytes_a, self.bytes_b))
        ids = range(max(len(self.bytes_a), len(self.bytes_b)))
        #: Each id spelled with a sign behind it, by sign and id.
        self.names = np.array([[f"{k}{sign}".encode() for k in ids] for sign in ",|;"])

    def encode(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Both tokenizers' ids of a space and the text, part by part; None if a part is not spelled like the text.

        Both tokenizers always cut before a single space between letters, so long texts are
        cut there and each part encoded on its own.
        """
        for part in text_parts(text):
            spaced = " " + part
            b = self.ids_b[self.merge_b(spaced)]
            if "▁" in part or b.min() < 0:
                b = np.array(self.encode_b(part))
                if b"".join(map(self.bytes_b.__getitem__, b.tolist())) != spaced.encode():
                    yield None
                    continue
            # The byte-level tokens always spell the text.
            yield np.array(self.encode_a(spaced)), b


def text_parts(text: str, size: int = 200_000) -> Iterator[str]:
    """The text cut at single spaces between two letters, at least ``size`` signs apart, without those spaces."""
    cut, low = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])"), 0
    while len(text) - low > size and (found := cut.search(text, low + size)):
        yield text[low:found.start()]
        low = found.end()
    yield text[low:]


#: Links in a block of rows, about.
BLOCK_LINKS = 500_000

#: Tokens of A that are aligned together, about.
TOGETHER = 50_000

PAIRS: dict[tuple[str, str], TokenizerPair] = {}


def tokenizer_pair(*paths: str) -> TokenizerPair:
    """The Python worker's tokenizers, kept for its later tasks."""
    if paths not in PAIRS:
        PAIRS[paths] = TokenizerPair(*paths)
    return PAIRS[paths]


def common_cuts(a: np.ndarray, b: np.ndarray, lasts_a: np.ndarray, lasts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side lie before each common cut, given where the tokens of some texts end.

    ``lasts_a`` and ``lasts_b`` count the tokens up to the end of each text, which is a common
    cut. Tokens between two neighbouring cuts are a group: they cover the same bytes and have
    no common end inside. All parts of all texts are split at the same time.
    """
    cuts = [(lasts_a, lasts_b)]
    i, k, j, m = np.append(0, lasts_a[:-1]), lasts_a, np.append(0, lasts_b[:-1]), lasts_b
    reach = np.zeros(len(i), int)  # how far from the middle a cut is looked for
    while len(i := i[wide := (k - i > 1) & (m - j > 1)]):
        k, j, m, reach = k[wide], j[wide], m[wide], reach[wide]
        middle = (i + k - 1) // 2
        low, high = np.maximum(i, middle - reach), np.minimum(k - 1, middle + reach + 1)
        first = np.cumsum(high - low) - (high - low)
        tried = np.arange(first[-1] + high[-1] - low[-1]) + np.repeat(low - first, high - low)
        away = tried - np.repeat(middle, high - low)
        away = np.where(b[np.searchsorted(b, a[tried])] == a[tried], 2 * np.abs(away) + (away < 0), 2 * len(a))
        nearest = np.minimum.reduceat(away, first)
        split = nearest < 2 * len(a)
        cut_a = (middle + np.where(nearest % 2, -(nearest // 2), nearest // 2))[split] + 1
        cut_b = np.searchsorted(b, a[cut_a - 1]) + 1
        cuts.append((cut_a, cut_b))
        # A split part becomes two; one without a cut so far stays if it has ends not tried yet.
        times = np.where(split, 2, (low > i) | (high < k - 1))
        i, k, j, m, reach = (np.repeat(x, times) for x in (i, k, j, m, np.where(split, 0, 2 * reach + 1)))
        right = np.cumsum(times)[split] - 1
        k[right - 1] = i[right] = cut_a
        m[right - 1] = j[right] = cut_b
    return tuple(np.sort(np.concatenate(side)) for side in zip(*cuts))


def align_parts(pair: TokenizerPair, parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int, bytes, np.ndarray]]:
    """Token numbers of both sides, groups, their spelling, and the links as ``a << 32 | b``, for both sides' ids of each part."""
    a, b = map(np.concatenate, zip(*parts))
    lasts_a, lasts_b = (np.cumsum(list(map(len, side))) for side in zip(*parts))
    ends_a, ends_b = np.cumsum(pair.sizes_a[a]), np.cumsum(pair.sizes_b[b])
    cuts_a, cuts_b = common_cuts(ends_a, ends_b, lasts_a, lasts_b)

    # Each group's tokens of A stand before its tokens of B, each with the sign that follows it.
    sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    signs_a, signs_b = np.zeros(len(a), int), np.zeros(len(b), int)
    signs_a[cuts_a - 1], signs_b[cuts_b - 1] = 1, 2
    spelled = np.empty(len(a) + len(b), pair.names.dtype)
    spelled[np.arange(len(a)) + np.repeat(cuts_b - sizes_b, sizes_a)] = pair.names[signs_a, a]
    spelled[np.arange(len(b)) + np.repeat(cuts_a, sizes_b)] = pair.names[signs_b, b]

    # Between two neighbouring cuts of either side lies one token of each.
    sides = np.zeros(ends_a[-1] + 1, np.uint8)
    sides[ends_a] = 1
    sides[ends_b] += 2
    cuts = np.flatnonzero(sides)
    cut_by_a, cut_by_b = sides[cuts] & 1, sides[cuts] >> 1
    links = a[np.cumsum(cut_by_a, dtype=int) - cut_by_a] << 32 | b[np.cumsum(cut_by_b, dtype=int) - cut_by_b]

    groups, last_links = np.searchsorted(cuts_a, lasts_a) + 1, np.searchsorted(cuts, ends_a[lasts_a - 1]) + 1
    low = (0, 0, 0, 0)
    for high in zip(lasts_a.tolist(), lasts_b.tolist(), groups.tolist(), last_links.tolist()):
        n_a, n_b, n_groups, _ = (x - y for x, y in zip(high, low))
        text = spelled[low[0] + low[1]:high[0] + high[1]].tobytes().translate(None, b"\0")
        yield n_a, n_b, n_groups, text[:-1], links[low[3]:high[3]]
        low = high


def align_texts(pair: TokenizerPair, texts: Iterable[str | None]) -> list[tuple[int, int, int, str, np.ndarray]]:
    """What ``align_parts`` gives, for each whole text; texts are aligned together, a bounded number of tokens at a time."""
    found: list[list] = []
    owners, parts, held = [], [], 0

    def align() -> None:
        for own, result in zip(owners, align_parts(pair, parts) if parts else ()):
            own.append(result)
        owners.clear()
        parts.clear()

    for text in texts:
        found.append([])
        for part in pair.encode(text) if text else ():
            if part is None:
                found[-1] = []
                break
            owners.append(found[-1])
            parts.append(part)
            held += len(part[0])
            if held > TOGETHER:
                align()
                held = 0
    align()
    rows = []
    for own in found:
        n_a, n_b, n_groups, groups, links = zip(*own) if own else ((), (), (), (), (np.empty(0, np.int64),))
        rows.append((sum(n_a), sum(n_b), sum(n_groups), b";".join(groups).decode(), np.concatenate(links)))
    return rows


def pack(links: np.ndarray) -> bytes:
    """Sorted links as bytes, the first byte of each, then the second and so on, which compresses well."""
    return np.sort(links).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(links: pa.Scalar) -> np.ndarray:
    return np.frombuffer(links.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.int64)[:, 0]


def align_documents(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, block, links`` for each row of ``docs`` (``doc_id, text``).

    ``groups`` spells the ids as ``a1,a2|b1;a3|b2,b3``. ``links`` holds one packed
    number for each two tokens that overlap, ``a << 32 | b``. ``block`` numbers runs of
    rows with a bounded number of links. A text that is null, empty or not
    spelled like its tokens has none.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = (byte_path or os.path.join(folder, "byte_bpe_50k.json"), piece_path or os.path.join(folder, "piece_bpe_32k.model"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pair, block, held = tokenizer_pair(*paths), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                rows = []
                for *counts, groups, links in align_texts(pair, (text.as_py() for text in batch.column(1).slice(low, 200))):
                    rows.append((*counts, groups, block, pack(links)))
                    held += len(links)
                    if held > BLOCK_LINKS:
                        block, held = block + 1, 0
                yield dict(zip(("n_a", "n_b", "n_groups", "groups", "block", "links"), zip(*rows))) | {
                    "doc_id": batch.column(0).slice(low, 200)}

    return map_columns(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, n_a long, n_b long, n_groups long, groups string, block long, links binary")


def count_links(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links, n_best, count_sum`` in place of ``block`` and ``links``.

    A pair of ids counts once for each document that links it. ``n_best`` are the links whose
    pair has the highest count of all pairs with its A id, ``count_sum`` adds up the counts of
    all links. Each block of rows gets the counts of its own pairs only, so no task or
    broadcast holds the whole table of pairs.
    """
    written = run_folder(spark, "alignment")
    aligned.write.option("compression", "zstd").parquet(written)
    aligned = spark.read.parquet(written)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        block, held = None, []

        def counted() -> dict:
            pairs, docs = np.unique(np.concatenate(held), return_counts=True)
            return {"block": np.full(len(pairs), block), "pair": pairs, "docs": docs}

        for batch in batches:
            for own, links in zip(batch.column(0).to_pylist(), batch.column(1)):
                if own != block and held:
                    yield counted()
                    held = []
                block = own
                held.append(np.unique(unpack(links)))
        if held:
            yield counted()

    pairs = checkpointed(map_columns(aligned.select("block", "links"), distinct, "block long, pair long, docs long"))
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    rated = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    known = pairs.select("block", "pair").join(rated, "pair")

    def look_up(docs: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pair, n, best = (known[c].to_numpy() for c in ("pair", "n", "best"))
        rows = []
        for links in docs["links"]:
            at = np.searchsorted(pair, unpack(links))
            rows.append((len(at), int(best[at].sum()), int(n[at].sum())))
        docs = docs.drop_columns(["block", "links"])
        for name, column in zip(("n_links", "n_best", "count_sum"), zip(*rows)):
            docs = docs.append_column(name, pa.array(column, pa.int64()))
        return docs

    schema = StructType([f for f in aligned.schema if f.name not in ("block", "links")]
                        + [StructField(c, LongType()) for c in ("n_links", "n_best", "count_sum")])
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(look_up, schema)
