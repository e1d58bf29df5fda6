"""Finding personal data with patterns and a linear-chain conditional random field.

Patterns find what has a fixed form: e-mail and IP addresses, card numbers that pass
their checksum, phone numbers. The random field labels words from their shapes and adds
what the patterns miss. Every kind needs a digit or an @, so words with neither are fixed
to "other"; the chain then falls apart into runs of the remaining words, and decoding
only these runs gives the same labels as decoding the whole text.

The field is trained in numpy from a small labelled table and decoded by Viterbi, many
runs at a time.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.frames import map_columns, seeded_sample, with_text_results

KINDS = ("email", "ip", "card", "phone")
FEATURES = 1 << 12
TEMPLATES = 6

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
TELLING_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for chain in NUMBERS.finditer(text):
        parts, start = chain[0].split("."), chain.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def find_patterns(text: str) -> list[Span]:
    """Leftmost matches of each kind that do not overlap others of their kind, by kind and place."""
    found = [("email", *span) for span in _emails(text)]
    if not TELLING.search(text):
        return found
    found += [("ip", *span) for span in _addresses(text)]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def word_runs(text: str) -> list[list[tuple[int, int]]]:
    """Spans of the words with a digit or an @, in runs of neighbours."""
    runs: list[list[tuple[int, int]]] = []
    for m in TELLING_WORD.finditer(text):
        if runs and text[runs[-1][-1][1]:m.start()].isspace():
            runs[-1].append(m.span())
        else:
            runs.append([m.span()])
    return runs


def _shape(word: str) -> str:
    return re.sub("(.)\\1+", "\\1", re.sub("[0-9]", "9", re.sub(r"[^\W\d_]", "a", word[:200])))


def run_features(words: Sequence[str]) -> list[list[int]]:
    """``TEMPLATES`` hashed features for each word of a run: shapes of the word and its neighbours, digits, checks."""
    shapes = ["<", *map(_shape, words), ">"]
    rows = []
    for k, word in enumerate(words):
        digits = re.sub("[^0-9]", "", word)
        core = word.strip(".,;:!?\"'()")
        check = ("luhn" if 13 <= len(digits) <= 19 and passes_luhn(digits)
                 else "quad" if next(_addresses(core), None) == (0, len(core))
                 else "mail" if next(_emails(core), None) == (0, len(core)) else "none")
        values = (shapes[k + 1], shapes[k] + shapes[k + 1], shapes[k + 1] + shapes[k + 2],
                  str(min(len(digits), 20)), check, check + word[:1] + str(len(digits) // 3))
        rows.append([zlib.crc32(f"{t} {v}".encode()) % FEATURES for t, v in enumerate(values)])
    return rows


class ChainTagger:
    """A linear-chain conditional random field over hashed word features."""

    def __init__(self) -> None:
        labels = len(KINDS) + 1
        self.emit = np.zeros((FEATURES, labels))
        self.move = np.zeros((labels, labels))

    @staticmethod
    def _padded(runs: Sequence[Sequence]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(r) for r in runs])
        words = np.zeros((len(runs), sizes.max(), TEMPLATES), int)
        for k, r in enumerate(runs):
            words[k, :len(r)] = r
        return words, np.arange(sizes.max()) < sizes[:, None]

    def fit(self, runs: Sequence[Sequence], labels: Sequence[Sequence[int]], steps: int = 80,
            rate: float = 0.2, decay: float = 1e-3) -> ChainTagger:
        """Maximises the likelihood of ``labels`` by gradient steps from forward-backward sums."""
        if not runs:
            return self
        words, real = self._padded(runs)
        n, length = real.shape
        wanted = np.zeros((n, length, len(self.move)))
        for k, row in enumerate(labels):
            wanted[k, np.arange(len(row)), row] = 1
        moved = np.einsum("nti,ntj->ij", wanted[:, :-1], wanted[:, 1:])
        total = real.sum()
        memory = [np.zeros_like(self.emit), np.zeros_like(self.move)]
        for _ in range(steps):
            scores = self.emit[words].sum(axis=2)
            ahead, back = np.zeros_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0]
            for t in range(1, length):
                step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.move, axis=1) + scores[:, t]
                ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
            for t in range(length - 2, -1, -1):
                step = np.logaddexp.reduce(self.move + (scores[:, t + 1] + back[:, t + 1])[:, None], axis=2)
                back[:, t] = np.where(real[:, t + 1, None], step, 0)
            whole = np.logaddexp.reduce(ahead[:, -1], axis=1)
            belief = np.exp(ahead + back - whole[:, None, None]) * real[:, :, None]
            pairs = np.exp(ahead[:, :-1, :, None] + self.move + (scores + back)[:, 1:, None]
                           - whole[:, None, None, None]) * real[:, 1:, None, None]
            slope = np.zeros_like(self.emit)
            np.add.at(slope, words, (wanted - belief)[:, :, None])
            for weights, g, past in zip((self.emit, self.move), (slope, moved - pairs.sum(axis=(0, 1))), memory):
                g = g / total - decay * weights
                past += g * g
                weights += rate * g / (np.sqrt(past) + 1e-8)
        return self

    def decode(self, runs: Sequence[Sequence], batch: int = 2000) -> list[list[int]]:
        """The most likely labels of each run, by Viterbi over batches of runs of like length."""
        best: list[list[int]] = [[] for _ in runs]
        order = sorted(range(len(runs)), key=lambda k: len(runs[k]))
        low = 0
        while low < len(order):
            size = len(runs[order[low]])
            some = order[low:low + max(1, min(batch, 200_000 // size))]
            low += len(some)
            words, real = self._padded([runs[k] for k in some])
            scores = self.emit[words].sum(axis=2)
            came = np.zeros(scores.shape, int)
            now = scores[:, 0]
            for t in range(1, scores.shape[1]):
                ways = now[:, :, None] + self.move
                came[:, t] = np.where(real[:, t, None], ways.argmax(axis=1), np.arange(len(self.move)))
                now = np.where(real[:, t, None], ways.max(axis=1) + scores[:, t], now)
            label = now.argmax(axis=1)
            path = np.empty(real.shape, int)
            for t in range(scores.shape[1] - 1, -1, -1):
                path[:, t] = label
                label = came[np.arange(len(some)), t, label]
            for row, k in enumerate(some):
                best[k] = path[row, :len(runs[k])].tolist()
        return best


def learn_tagger(labelled: DataFrame, most_runs: int = 5_000, most_words: int = 16) -> ChainTagger:
    """Trains on a small table ``text, spans array<struct<kind string, start int, end int>>``.

    At most ``most_runs`` runs of at most ``most_words`` words reach the trainer, as hashed
    features; null texts are left out. Without rows every word is labelled "other".
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            features, labels = [], []
            for text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                for run in word_runs(text):
                    run = run[:most_words]
                    features.append([x for row in run_features([text[a:b] for a, b in run]) for x in row])
                    labels.append([next((KINDS.index(s["kind"]) + 1 for s in spans or ()
                                         if s["start"] < b and a < s["end"]), 0) for a, b in run])
            yield {"features": features, "labels": labels}

    rows = (map_columns(labelled.where(F.col("text").isNotNull()).select("text", "spans"), examples,
                        "features array<int>, labels array<int>")
            .orderBy(F.xxhash64("features"), "features", "labels").limit(most_runs).collect())
    return ChainTagger().fit([np.reshape(r.features, (-1, TEMPLATES)) for r in rows], [r.labels for r in rows])


def label_by_patterns(docs: DataFrame, documents: int = 3000, seed: int = 0) -> DataFrame:
    """A labelled table for ``learn_tagger``: at most ``documents`` texts with digits or an @, labelled by the patterns."""

    def label(texts: list[str | None]) -> dict:
        return {"spans": [[dict(zip(("kind", "start", "end"), s)) for s in find_patterns(t)] for t in texts]}

    telling = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    return with_text_results(seeded_sample(telling, documents, seed), label,
                             "spans array<struct<kind string, start int, end int>>", ["text"])


def find_spans(texts: Sequence[str | None], tagger: ChainTagger) -> list[tuple[list[Span], list[Span]]]:
    """Per text the patterns' spans and those that only the tagger finds, apart from the former."""
    found = [(find_patterns(t or ""), []) for t in texts]
    places, words = [], []
    for k, text in enumerate(texts):
        if text and TELLING.search(text):
            for run in word_runs(text):
                places.append((k, run))
                words.append(run_features([text[a:b] for a, b in run]))
    for (k, run), labels in zip(places, tagger.decode(words)):
        base, more = found[k]
        for start, end, label in _joined(run, labels):
            part = texts[k][start:end]
            start += len(part) - len(part.lstrip(".,;:!?\"'"))
            end -= len(part) - len(part.rstrip(".,;:!?\"'"))
            if start < end and not any(a < end and start < b for _, a, b in base):
                more.append((KINDS[label - 1], start, end))
    return found


def _joined(run: Sequence[tuple[int, int]], labels: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    first = 0
    for k in range(1, len(run) + 1):
        if k == len(run) or labels[k] != labels[first]:
            if labels[first]:
                yield run[first][0], run[k - 1][1], labels[first]
            first = k


def _in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def find_personal_data(docs: DataFrame, tagger: ChainTagger, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``base`` and ``added``: arrays of (kind, start, end) in code points, end exclusive.

    ``base`` has the patterns' spans, ``added`` those of the tagger. Null and empty texts
    have none.
    """
    named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in _in_order(spans)]

    def scan(texts: list[str | None]) -> dict:
        base, more = zip(*find_spans(texts, tagger))
        return {"base": list(map(named, base)), "added": list(map(named, more))}

    spans = "array<struct<kind string, start int, end int>>"
    return with_text_results(docs, scan, f"base {spans}, added {spans}", keep)


def mask_personal_data(docs: DataFrame, tagger: ChainTagger) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``[email]``."""

    def mask(texts: list[str | None]) -> dict:
        masked = []
        for text, (base, more) in zip(texts, find_spans(texts, tagger)):
            done, parts = 0, []
            for kind, start, end in sorted(base + more, key=lambda s: (s[1], -s[2])):
                if start >= done:
                    parts += [text[done:start], f"[{kind}]"]
                done = max(done, end)
            masked.append(text if text is None else "".join(parts) + text[done:])
        return {"text": masked}

    return with_text_results(docs, mask, "text string").select(docs.columns)
