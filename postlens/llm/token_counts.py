"""Counting greedy longest-match word pieces with a linear-time automaton.

The vocabulary is a trie. Each node keeps a failure link: the node that stands for what is
left of its string after the longest pieces are taken off the front, and how many pieces
that takes. Reading a word then needs one pass, without going back and without building
the pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame

from postlens.llm.frames import with_text_results


class PieceCounter:
    """Counts the pieces of words given as bytes; ``pieces`` must hold every single byte used."""

    def __init__(self, pieces: Iterable[bytes], most_words: int = 500_000):
        self.next: dict[int, int] = {}
        whole, level = {0: False}, [0]
        for piece in set(pieces) - {b""}:
            node = 0
            for byte in piece:
                node = self.next.setdefault(node << 8 | byte, len(whole))
                whole.setdefault(node, False)
            whole[node] = True
        children: dict[int, list[tuple[int, int]]] = {}
        for key, child in self.next.items():
            children.setdefault(key >> 8, []).append((key & 255, child))
        self.link, self.popped = [0] * len(whole), [0] * len(whole)
        while level:
            below = []
            for node in level:
                for byte, child in children.get(node, ()):
                    below.append(child)
                    if whole[child]:
                        self.popped[child] = 1
                        continue
                    at, count = self.link[node], self.popped[node]
                    while at << 8 | byte not in self.next:
                        if not at:
                            raise ValueError(f"no piece for byte {byte}")
                        count += self.popped[at]
                        at = self.link[at]
                    self.link[child], self.popped[child] = self.next[at << 8 | byte], count
            level = below
        self.known: dict[bytes, int] = {}
        self.most_words = most_words

    def count_word(self, word: bytes) -> int:
        node = count = 0
        step, link, popped = self.next, self.link, self.popped
        for byte in word:
            while (key := node << 8 | byte) not in step:
                if not node:
                    raise ValueError(f"no piece for byte {byte}")
                count += popped[node]
                node = link[node]
            node = step[key]
        while node:
            count += popped[node]
            node = link[node]
        return count

    def count(self, text: bytes) -> int:
        """Pieces of the text's words, each read with one space before it."""
        words = text.split()
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > self.most_words:
                self.known = {}
            for k, word in enumerate(words):
                if found[k] is None:
                    found[k] = self.known[word] = self.count_word(b" " + word)
        return sum(found)


COUNTERS: dict[str, PieceCounter] = {}


def piece_counter(path: str) -> PieceCounter:
    """The Python worker's counter for the byte-level vocabulary in ``path``, kept for its later tasks."""
    if path not in COUNTERS:
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # Pieces spell each byte as one printable sign: itself if printable, else the next free sign from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        free = iter(range(256, 512))
        byte_of = {chr(b if b in plain else next(free)): b for b in range(256)}
        COUNTERS[path] = PieceCounter(bytes(byte_of[s] for s in piece) for piece in vocabulary
                                      if all(s in byte_of for s in piece))
    return COUNTERS[path]


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the greedy longest-match pieces of each text; 0 for null and empty ones."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def count(texts: list[str | None]) -> dict:
        counter = piece_counter(path)
        return {"n_tokens": [counter.count((t or "").encode()) for t in texts]}

    return with_text_results(docs, count, "n_tokens long", keep)
