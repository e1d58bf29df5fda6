"""Hierarchical packing of tokenized documents into training windows of several lengths.

Every document is tokenized and cut into pieces. Whole windows of the longest context are
cut off long documents first. Each remaining piece is routed to the shortest context that
holds it and opens a window there; the gap is filled with the longest pieces of the
shorter contexts that fit, and at last with a piece cut to size. So each window is full.
What is left at the end of a group fills windows of smaller powers of two.

Documents are packed where they are read, in groups of bounded size: nothing is shuffled.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from postlens.llm.frames import map_columns

CONTEXTS = (256, 512, 1024, 2048)
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, context int, step_group long")


class TextEncoder:
    """Token ids of whole texts, as little-endian 32-bit integers, from a tokenizer file.

    The tokenizer splits texts at white space and then into runs of letters, single digits
    and runs of other signs, and encodes each part on its own. So the ids of words and
    parts are kept, and only new parts go through the tokenizer's model.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        import regex
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.normalize = tokenizer.normalizer.normalize_str
        self.tokenize = tokenizer.model.tokenize
        self.raw = [k.to_bytes(4, "little") for k in range(tokenizer.get_vocab_size())]
        # The model reads each byte as one printable sign: itself if printable, else the next free sign from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        free = iter(range(256, 512))
        self.signs = {b: b if b in plain else next(free) for b in range(256)}
        space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
        self.split = regex.compile(
            rf"'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}]+|[\p{{N}}]|[^{space}\p{{L}}\p{{N}}]+").findall
        self.special = {t.content: k for k, t in tokenizer.get_added_tokens_decoder().items()}
        self.cut_special = regex.compile(b"(" + b"|".join(regex.escape(s.encode()) for s in self.special) + b")").split
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.most_words = most_words

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            signs = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(self.signs)
            ids = self.parts[part] = b"".join([self.raw[t.id] for t in self.tokenize(signs)])
        return ids

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if (low := text.lower()).isalpha() and (text.isascii() or "Σ" not in text and is_normalized("NFC", text)):
            ids = self._part(low)
        else:
            text = text if text.isascii() else self.normalize(text)
            ids = b"".join([self._part(part) for part in self.split(text)])
        self.known[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of the whole text; special tokens count as such only if spelled exactly."""
        if b"<|" in text and len(parts := self.cut_special(text)) > 1:
            return b"".join([self.raw[self.special[part.decode()]] if k % 2 else self._encode(part)
                             for k, part in enumerate(parts)])
        return self._encode(text)

    def _encode(self, text: bytes) -> bytes:
        words = text.lower().split()
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > self.most_words:
                self.known, self.parts = {}, {}
            found = [self._learn(w) if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)


ENCODERS: dict[tuple[str, int], TextEncoder] = {}


def encoder(path: str, most_words: int) -> TextEncoder:
    """The Python worker's encoder for ``path``, kept for its later tasks."""
    if (path, most_words) not in ENCODERS:
        ENCODERS[path, most_words] = TextEncoder(path, most_words)
    return ENCODERS[path, most_words]


def pack_lengths(lengths: Sequence[int], contexts: Sequence[int] = CONTEXTS) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (document, start, length) that cover each document exactly once.

    Every window's length is one of ``contexts`` or a smaller power of two; the contexts
    are powers of two themselves.
    """
    longest = contexts[-1]
    windows, pool = [], []
    for doc, n in enumerate(lengths):
        whole = n - n % longest
        windows += [[(doc, start, longest)] for start in range(0, whole, longest)]
        if n > whole:
            pool.append((n - whole, doc, whole))
    pool.sort()
    while pool:
        length, doc, start = pool.pop()
        window = [(doc, start, length)]
        gap = contexts[bisect_left(contexts, length)] - length
        while gap and pool:
            k = bisect_right(pool, gap, key=lambda piece: piece[0])
            length, doc, start = pool.pop(k - 1 if k else 0)
            if length > gap:
                insort(pool, (length - gap, doc, start + gap))
                length = gap
            window.append((doc, start, length))
            gap -= length
        windows += [window] if not gap else _powers_of_two(window)
    return windows


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    left, windows = sum(p[2] for p in pieces), []
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        windows.append([])
        while room:
            doc, start, length = pieces.pop()
            if length > room:
                pieces.append((doc, start + room, length - room))
                length = room
            windows[-1].append((doc, start, length))
            room -= length
    return windows


def step_groups(windows: Sequence[Sequence[tuple[int, int, int]]], step_tokens: int) -> list[int]:
    """A step for each window, so that steps hold about as many tokens and the same mix of lengths."""
    sizes = [sum(p[2] for p in w) for w in windows]
    steps = max(1, round(sum(sizes) / step_tokens))
    groups = [0] * len(windows)
    for rank, k in enumerate(sorted(range(len(windows)), key=lambda k: -sizes[k])):
        turn, place = divmod(rank, steps)
        groups[k] = place if turn % 2 == 0 else steps - 1 - place
    return groups


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1,
                   contexts: Sequence[int] = CONTEXTS, group_tokens: int = 4_000_000,
                   step_tokens: int = 131_072, cached_words: int = 400_000) -> DataFrame:
    """One row per piece of ``docs`` (``doc_id, text``): where it comes from and where it lies.

    A document's ids end with ``end_id``, so a null or empty text is one token long.
    ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence; ``context`` is the sequence's length and ``step_group`` the training step it
    is dealt to. Rows repeated with the same id are packed each on its own. A Python worker
    keeps the ids of up to ``cached_words`` words, about 0.5 KB each.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    contexts = tuple(sorted(contexts))
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode, base = encoder(path, cached_words).encode, TaskContext.get().partitionId() << 33
        made = steps = held = 0
        names: list[int | None] = []
        ids: list[bytes] = []

        def flush() -> dict:
            nonlocal made, steps, held
            windows = pack_lengths([len(x) // 4 for x in ids], contexts)
            groups = step_groups(windows, step_tokens)
            rows = []
            for k in sorted(range(len(windows)), key=groups.__getitem__):
                offset, context = 0, sum(p[2] for p in windows[k])
                for doc, start, length in windows[k]:
                    rows.append((names[doc], start, length, zlib.crc32(memoryview(ids[doc])[4 * start:4 * (start + length)]),
                                 len(ids[doc]) // 4, base + made, offset, context, base + steps + groups[k]))
                    offset += length
                made += 1
            steps += max(groups) + 1
            held = 0
            names.clear()
            ids.clear()
            return dict(zip([c.split()[0] for c in PIECES.split(", ")], zip(*rows)))

        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            keys = batch.column(0).to_pylist()
            for key, text in zip(keys, texts):
                names.append(key)
                ids.append(encode(text.as_py() or b"") + end)
                held += len(ids[-1]) // 4
                if held >= group_tokens:
                    yield flush()
        if ids:
            yield flush()

    return map_columns(docs.select("doc_id", "text"), pack, PIECES)
