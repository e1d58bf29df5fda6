"""Removing long byte strings that an earlier document already has.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with
a smaller id. The search is exact and runs in three shuffles:

1. Every string of that length has an anchor: the short string in it whose hash is least.
   Neighbouring strings mostly share one, so a text falls into pieces, each with the
   strings of one anchor. Equal strings have equal anchors, wherever they stand. Only
   hashes of anchors and pieces are shuffled, once per piece, chunk of documents and
   anchor; they tell which pieces are repeated whole and which anchors have different
   pieces.
2. The different pieces of an anchor meet as text. Their suffixes are sorted and turned
   into a Burrows-Wheeler transform, on which breadth-first backward extension splits the
   suffixes by ever longer common prefixes, and stops at the wanted length: what is still
   together then has that many bytes in common.
3. The smallest document of each string goes back to the chunks, which cut their texts.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR = 20
LAST = np.iinfo(np.int64).max
BASE = 0x9E3779B97F4A7C15
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    up, down = np.full(n + 1, BASE, np.uint64), np.full(n + 1, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


CODES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def pieces_of(data: np.ndarray, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Pieces of the documents that end at ``ends`` in ``data``.

    ``first`` and ``last`` are the starts of a piece's first and last string, ``doc`` the
    document's place, ``anchor`` and ``content`` hashes of the anchor and the whole piece.
    """
    n = len(data)
    if n < length:
        return {k: np.zeros(0, np.int64) for k in ("first", "last", "doc")} | {
            k: np.zeros(0, np.uint64) for k in ("anchor", "content")}
    up, down = _powers(1 << max(20, n.bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[data] * up[:n], dtype=np.uint64)])
    grams = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:n - ANCHOR + 1])
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, have = length - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    inside = np.ones(len(least) + 1, bool)
    inside[-1] = False
    for start, end in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist()):
        inside[max(start, end - length + 1):end] = False
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    same = np.concatenate([[False], (at[1:] == at[:-1]) & inside[1:-1] & inside[:-2], [False]])
    first = np.flatnonzero(inside[:-1] & ~same[:-1])
    last = np.flatnonzero(inside[:-1] & ~same[1:])
    return {"first": first, "last": last, "doc": np.searchsorted(ends, first, side="right"),
            "anchor": grams[at[first]],
            "content": _mixed((sums[last + length] - sums[first]) * down[first] + (last - first).astype(np.uint64))}


def _smallest(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, a place of each, and the smallest document at each."""
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[:len(keys)])
    return keys[order[heads]], order[heads], np.minimum.reduceat(docs[order], heads) if len(heads) else docs[:0]


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in the order of their first ``depth`` bytes or more."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n].copy().view(">u8").ravel().astype(np.uint64)
    have = 8
    while True:
        order = np.argsort(key)
        sorted_key = key[order]
        new = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])
        if have >= depth or new.all():
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        key = rank << np.uint64(32)
        key[:n - have] |= rank[have:]
        have *= 2


def shared_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, and where runs of them with ``length`` bytes in common start, with the end.

    ``found`` marks the borders between suffixes whose common prefix is already known to be
    shorter. Each round extends by one byte to the left the intervals whose right border is
    new, which finds all borders with common prefixes one byte longer.
    """
    order = sort_suffixes(text, length)
    n = len(text)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    back = np.empty(n, np.int64)
    back[by_byte] = np.arange(n)
    # The next place with the same byte before its suffix, or n.
    following = np.full(n, n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following[by_byte[:-1][same]] = by_byte[1:][same]
    found = np.zeros(n + 1, bool)
    found[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        places = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        ends = back[places[following[places] >= np.repeat(high, sizes)]] + 1
        ends = np.unique(ends[~found[ends]])
        if not len(ends):
            break
        found[ends] = True
        borders = np.flatnonzero(found)
        low, high = borders[np.searchsorted(borders, ends) - 1], ends
    return order, np.flatnonzero(found)


def smallest_documents(pieces: list[bytes], docs: np.ndarray, length: int) -> list[tuple[int, int, int, int]]:
    """(piece, first, last, document): strings that also start in pieces of a smaller document.

    The strings start at ``first`` to ``last`` of the piece.
    """
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    owner = np.repeat(np.arange(len(pieces)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = offset <= sizes[owner] - 1 - length
    order, borders = shared_prefixes(text, length)
    least = np.minimum.reduceat(np.where(whole, docs[owner], LAST)[order], borders[:-1])
    best = np.empty(len(text), np.int64)
    best[order] = np.repeat(least, np.diff(borders))
    told = np.flatnonzero(whole & (best < docs[owner]))
    new = np.concatenate([[True], (np.diff(told) != 1) | (best[told][1:] != best[told][:-1])])[:len(told)]
    heads, tails = told[new], told[np.concatenate([new[1:], [True]])[:len(told)]]
    return list(zip(owner[heads].tolist(), offset[heads].tolist(), offset[tails].tolist(), best[heads].tolist()))


def _slabs(table: pa.Table, most: int = 1 << 20):
    """Documents of a chunk, joined to at most ``most`` bytes or one document: ids, bytes, ends."""
    ids, texts, size = [], [], 0
    for doc, text in zip(table["id"].to_pylist(), table["text"]):
        text = text.as_py() or b""
        if ids and size + len(text) > most:
            yield np.array(ids), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
            ids, texts, size = [], [], 0
        ids.append(doc)
        texts.append(text)
        size += len(text)
    if ids:
        yield np.array(ids), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def _all(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _by_place(docs: np.ndarray) -> bytes:
    """Ids byte by byte, all first bytes first: most are alike further on, so the shuffle compresses them away."""
    return docs.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_places(column: pa.ChunkedArray) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint8).reshape(8, -1).T for x in column.to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts)).view("<i8").ravel()


HEARD = "chunk int, content binary, first binary, last binary, doc binary, mixed binary"


def remove_repeats(docs: DataFrame, length: int = 50, chunk_bytes: int = 4 << 20, batch_bytes: int = 1 << 20) -> DataFrame:
    """Per document, what stays of its text after repeated strings of ``length`` bytes are cut.

    ``docs`` has ``doc_id, text``. Texts count as UTF-8 bytes; a null one is empty. Returns
    ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and ``kept_sha256`` of
    the remaining bytes. Rows without id come after all others; rows with the same id don't
    cut each other.
    """
    if not ANCHOR < length < 256:
        raise ValueError(f"length must lie between {ANCHOR} and 256")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks, n_buckets = total // chunk_bytes + 1, total // (4 * chunk_bytes) + 1
    source = docs.select(
        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_chunks)).cast("int").alias("chunk"),
        F.coalesce("doc_id", F.lit(LAST)).alias("id"), F.col("text").cast("binary").alias("text"))

    def chunk_pieces(table: pa.Table) -> dict[str, np.ndarray]:
        """The chunk's distinct pieces, each with its smallest document and its text if wanted."""
        parts = []
        for ids, data, ends in _slabs(table):
            found = pieces_of(data, ends, length)
            parts.append((found["content"], found["anchor"], ids[found["doc"]]))
        content, anchor, doc = (np.concatenate(c) for c in zip(*parts))
        content, at, doc = _smallest(content, doc)
        return {"content": content, "anchor": anchor[at], "doc": doc}

    def tell(key: tuple, table: pa.Table) -> pa.Table:
        found = chunk_pieces(table)
        bucket = (found["anchor"] % np.uint64(n_buckets)).astype(np.int64)
        rows = []
        for k in np.unique(bucket).tolist():
            own = bucket == k
            rows.append({"chunk": key[0].as_py(), "bucket": k, "content": found["content"][own].tobytes(),
                         "anchor": (found["anchor"][own] >> np.uint64(32)).astype(np.uint32).tobytes(),
                         "doc": _by_place(found["doc"][own])})
        return pa.Table.from_pylist(rows, pa.schema([("chunk", pa.int32()), ("bucket", pa.int32()), (
            "content", pa.binary()), ("anchor", pa.binary()), ("doc", pa.binary())]))

    heard = pa.schema([("chunk", pa.int32()), *((c, pa.binary()) for c in ("content", "first", "last", "doc", "mixed"))])

    def answer(chunk: np.ndarray, content: np.ndarray, first: np.ndarray, last: np.ndarray, doc: np.ndarray,
               mixed: np.ndarray) -> pa.Table:
        order = np.argsort(chunk, kind="stable")
        names, starts = np.unique(chunk[order], return_index=True)
        rows = []
        for name, part in zip(names.tolist(), np.split(order, starts[1:]) if len(order) else ()):
            rows.append({"chunk": name, "content": content[part].tobytes(), "first": first[part].astype(np.uint8).tobytes(),
                         "last": last[part].astype(np.uint8).tobytes(), "doc": doc[part].tobytes(),
                         "mixed": mixed[part].tobytes()})
        return pa.Table.from_pylist(rows, heard)

    def compare(table: pa.Table) -> pa.Table:
        """Tells each chunk of pieces that a smaller document has whole, and of anchors with different pieces."""
        content, anchor, doc = _all(table, "content", "<u8"), _all(table, "anchor", "<u4"), _from_places(table["doc"])
        chunk = np.repeat(table["chunk"].to_numpy(), [len(x.as_py()) // 8 for x in table["content"]])
        order = np.lexsort((content, anchor))
        content, anchor, doc, chunk = content[order], anchor[order], doc[order], chunk[order]
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
        least = np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]
        kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
        told = (least < doc) | (kinds > 1)
        zeros = np.zeros(told.sum(), np.uint8)
        return answer(chunk[told], content[told], zeros, zeros + 255, least[told], kinds[told] > 1)

    def spell(key: tuple, table: pa.Table, said: pa.Table) -> pa.Table:
        """The chunk's pieces whose anchor also has others, as text."""
        wanted = np.unique(_all(said, "content", "<u8")[_all(said, "mixed", "?")])
        parts = []
        for ids, data, ends in _slabs(table) if len(wanted) else ():
            found, raw = pieces_of(data, ends, length), data.tobytes()
            k = np.minimum(np.searchsorted(wanted, found["content"]), len(wanted) - 1)
            own = np.flatnonzero(wanted[k] == found["content"])
            parts += zip(found["content"][own].tolist(), found["anchor"][own].tolist(), ids[found["doc"][own]].tolist(),
                         [raw[a:b + length] for a, b in zip(found["first"][own].tolist(), found["last"][own].tolist())])
        rows: dict[int, dict[int, list]] = {}
        for content, anchor, doc, text in parts:
            piece = rows.setdefault(anchor % n_buckets, {}).setdefault(content, [anchor, doc, text])
            piece[1] = min(piece[1], doc)
        return pa.Table.from_pylist(
            [{"chunk": key[0].as_py(), "bucket": k, "content": np.array(list(held), np.uint64).tobytes(),
              "anchor": np.array([p[0] for p in held.values()], np.uint64).tobytes(),
              "doc": np.array([p[1] for p in held.values()], np.int64).tobytes(),
              "size": np.array([len(p[2]) for p in held.values()], np.uint16).tobytes(),
              "text": b"".join(p[2] for p in held.values())} for k, held in rows.items()],
            pa.schema([("chunk", pa.int32()), ("bucket", pa.int32()),
                       *((c, pa.binary()) for c in ("content", "anchor", "doc", "size", "text"))]))

    def extend(table: pa.Table) -> pa.Table:
        """Compares the different pieces of each anchor, string by string."""
        content, anchor, doc = _all(table, "content", "<u8"), _all(table, "anchor", "<u8"), _all(table, "doc", "<i8")
        chunk = np.repeat(table["chunk"].to_numpy(), [len(x.as_py()) // 8 for x in table["content"]])
        ends, text = np.cumsum(_all(table, "size", "<u2"), dtype=np.int64), b"".join(table["text"].to_pylist())
        starts = np.concatenate([[0], ends[:-1]])
        distinct, at, least = _smallest(content, doc)
        by_anchor = np.argsort(anchor[at], kind="stable")
        new = np.concatenate([[True], np.diff(anchor[at][by_anchor]) != 0])
        told, low = [], 0
        filled = np.cumsum((ends - starts)[at][by_anchor])
        while low < len(by_anchor):
            # Whole anchors, up to the size of a batch.
            high = max(low + 1, int(np.searchsorted(filled, filled[low] + batch_bytes)))
            while high < len(by_anchor) and not new[high]:
                high += 1
            some = by_anchor[low:high]
            pieces = [text[a:b] for a, b in zip(starts[at[some]].tolist(), ends[at[some]].tolist())]
            told += [(some[k], first, last, d) for k, first, last, d in smallest_documents(pieces, least[some], length)]
            low = high
        if not told:
            return heard.empty_table()
        piece, first, last, best = (np.array(c) for c in zip(*told))
        # Back to every chunk that has the piece.
        order = np.argsort(content, kind="stable")
        a, b = (np.searchsorted(content[order], distinct[piece], side=s) for s in ("left", "right"))
        each = b - a
        to = order[np.arange(each.sum()) + np.repeat(a - np.cumsum(each) + each, each)]
        return answer(chunk[to], content[to], *(np.repeat(x, each) for x in (first, last, best)), np.zeros(len(to), bool))

    def cut(key: tuple, table: pa.Table, said: pa.Table) -> pa.Table:
        own = chunk_pieces(table) if table.num_rows else {"content": np.zeros(0, np.uint64), "doc": np.zeros(0, np.int64)}
        n = len(own["content"])
        content = np.concatenate([own["content"], _all(said, "content", "<u8")])
        first = np.concatenate([np.zeros(n, np.int64), _all(said, "first", "u1")])
        last = np.concatenate([np.full(n, 255), _all(said, "last", "u1")])
        doc = np.concatenate([own["doc"], _all(said, "doc", "<i8")])
        order = np.argsort(content, kind="stable")
        content, first, last, doc = content[order], first[order], last[order], doc[order]
        rows = []
        for ids, data, ends in _slabs(table):
            found = pieces_of(data, ends, length)
            a, b = (np.searchsorted(content, found["content"], side=s) for s in ("left", "right"))
            each = b - a
            to = np.arange(each.sum()) + np.repeat(a - np.cumsum(each) + each, each)
            piece = np.repeat(np.arange(len(each)), each)
            earlier = doc[to] < ids[found["doc"][piece]]
            to, piece = to[earlier], piece[earlier]
            marks = np.zeros(len(data) + 1, np.int64)
            np.add.at(marks, found["first"][piece] + first[to], 1)
            np.add.at(marks, np.minimum(found["first"][piece] + last[to], found["last"][piece]) + length, -1)
            gone = np.cumsum(marks[:-1]) > 0
            for k, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
                off = gone[start:end]
                spans = int((off[1:] & ~off[:-1]).sum() + off[:1].sum())
                rows.append({"doc_id": None if ids[k] == LAST else int(ids[k]), "n_bytes": end - start,
                             "n_removed": int(off.sum()), "n_spans": spans,
                             "kept_sha256": hashlib.sha256(data[start:end][~off] if spans else data[start:end]).hexdigest()})
        return pa.Table.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), (
            "n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    chunks = source.groupBy("chunk")
    hashes = chunks.applyInArrow(tell, "chunk int, bucket int, content binary, anchor binary, doc binary")
    # Used twice, as the documents are; one query then shuffles either only once.
    whole = hashes.groupBy("bucket").applyInArrow(compare, HEARD)
    texts = chunks.cogroup(whole.groupBy("chunk")).applyInArrow(
        spell, "chunk int, bucket int, content binary, anchor binary, doc binary, size binary, text binary")
    parts = texts.groupBy("bucket").applyInArrow(extend, HEARD)
    return chunks.cogroup(whole.union(parts).groupBy("chunk")).applyInArrow(cut, RESULT)
