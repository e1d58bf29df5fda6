"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads lower-cased UTF-8 bytes forwards and backwards and labels every byte
with a distribution over the languages; a document's distribution is the mean over its
bytes. It is trained in numpy by backpropagation through time on short windows of a
bounded sample of labelled documents. Long texts are read in segments side by side, so a
batch of documents takes as many steps as a segment has bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.frames import seeded_sample, with_text_results

UNKNOWN = "und"


def _read(bytes_at: np.ndarray, table: np.ndarray, recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states [time, unit, row] of a gated recurrent layer over ``bytes_at`` [time, row].

    ``table`` [gate unit, byte] holds each byte's input to the update gate, the reset gate
    and the candidate. ``trace`` collects what backpropagation needs.
    """
    units = recurrent.shape[1]
    states = np.empty((len(bytes_at), units, bytes_at.shape[1]), np.float32)
    state = np.zeros((units, bytes_at.shape[1]), np.float32)
    for t, now in enumerate(bytes_at):
        inputs, past = table.take(now, axis=1), recurrent @ state
        gates, new = inputs[:2 * units], inputs[2 * units:]
        gates += past[:2 * units]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        new += gates[units:] * past[2 * units:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((state, gates, new, past[2 * units:]))
        states[t] = state - new
        states[t] *= gates[:units]
        states[t] += new
        state = states[t]
    return states


def _unread(bytes_at: np.ndarray, recurrent: np.ndarray, trace: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a layer's table and recurrent weights from those of its states."""
    units = recurrent.shape[1]
    inputs = np.empty((len(bytes_at), 3 * units, bytes_at.shape[1]), np.float32)
    weights, down = np.zeros_like(recurrent), np.zeros_like(wanted[0])
    for t in range(len(bytes_at) - 1, -1, -1):
        state, gates, new, past = trace[t]
        down = down + wanted[t]
        update, reset = gates[:units], gates[units:]
        candidate = down * (1 - update) * (1 - new * new)
        inputs[t, :units] = down * (state - new) * 2 * update * (1 - update)
        inputs[t, units:2 * units] = candidate * past * 2 * reset * (1 - reset)
        inputs[t, 2 * units:] = candidate
        through = inputs[t].copy()
        through[2 * units:] *= reset
        weights += through @ state.T
        down = down * update + recurrent.T @ through
    one_hot = (bytes_at.reshape(-1, 1) == np.arange(256)).astype(np.float32)
    return inputs.transpose(1, 0, 2).reshape(3 * units, -1) @ one_hot, weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Over the labels of ``scores`` [time, label, row]; the scores are small, as states lie between -1 and 1."""
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


class ByteLabeller:
    """Labels every byte of a text with a distribution over ``labels``."""

    def __init__(self, labels: Sequence[str], units: int = 8, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.labels = list(labels)
        shapes = {"table_f": (3 * units, 256), "table_b": (3 * units, 256), "recurrent_f": (3 * units, units),
                  "recurrent_b": (3 * units, units), "out": (len(self.labels), 2 * units), "bias": (len(self.labels), 1)}
        self.weights = {k: (draw.normal(size=s) * 0.3).astype(np.float32) for k, s in shapes.items()}

    def _states(self, windows: np.ndarray, traces: tuple = (None, None)) -> np.ndarray:
        w, at = self.weights, np.ascontiguousarray(windows.T)
        ahead = _read(at, w["table_f"], w["recurrent_f"], traces[0])
        back = _read(at[::-1], w["table_b"], w["recurrent_b"], traces[1])[::-1]
        return np.concatenate([ahead, back], axis=1)

    def fit(self, windows: np.ndarray, classes: np.ndarray, steps: int = 250, rows: int = 128,
            rate: float = 0.02, seed: int = 0) -> ByteLabeller:
        """Trains on equally long byte ``windows``; each step draws the classes equally often."""
        draw, w = np.random.default_rng(seed), self.weights
        of_class = [np.flatnonzero(classes == k) for k in range(len(self.labels))]
        mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        units = w["recurrent_f"].shape[1]
        for step in range(1, steps + 1):
            wanted = draw.integers(len(self.labels), size=rows)
            batch = windows[[draw.choice(of_class[k]) for k in wanted]]
            traces: tuple[list, list] = ([], [])
            states = self._states(batch, traces)
            wrong = _softmax(w["out"] @ states + w["bias"])
            wrong[:, wanted, np.arange(rows)] -= 1
            wrong /= rows * batch.shape[1] / 8
            down = w["out"].T @ wrong
            at = np.ascontiguousarray(batch.T)
            slope = {"out": np.einsum("tkr,tur->ku", wrong, states), "bias": wrong.sum(axis=(0, 2))[:, None]}
            slope["table_f"], slope["recurrent_f"] = _unread(at, w["recurrent_f"], traces[0], down[:, :units])
            slope["table_b"], slope["recurrent_b"] = _unread(at[::-1], w["recurrent_b"], traces[1], down[::-1, units:])
            for k, g in slope.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                w[k] -= (rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step))
                         / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self

    def label_bytes(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities [time, label, row] for byte ``windows`` [row, time]."""
        return _softmax(self.weights["out"] @ self._states(windows) + self.weights["bias"])

    def pool(self, texts: Sequence[str], segment: int = 128, rows: int = 1024) -> np.ndarray:
        """Mean label probabilities [text, label] over all bytes of each text; zeros for an empty one."""
        raw = [t.lower().encode() for t in texts]
        counts = np.array([-(-len(r) // segment) for r in raw], int)
        windows = np.frombuffer(b"".join(r.ljust(n * segment) for r, n in zip(raw, counts.tolist())),
                                np.uint8).reshape(-1, segment)
        owner = np.repeat(np.arange(len(raw)), counts)
        filled = np.full(len(windows), segment)
        last = np.cumsum(counts)[counts > 0] - 1
        filled[last] -= (counts * segment - [len(r) for r in raw])[counts > 0]
        pooled = np.zeros((len(raw), len(self.labels)))
        for low in range(0, len(windows), rows):
            part = slice(low, low + rows)
            found = self.label_bytes(windows[part])
            found *= (np.arange(segment)[:, None] < filled[part])[:, None]
            np.add.at(pooled, owner[part], found.sum(axis=0).T)
        return pooled / np.maximum([[len(r)] for r in raw], 1)


def learn_languages(docs: DataFrame, documents: int = 3000, window: int = 64, windows: int = 2,
                    steps: int = 250, seed: int = 0) -> ByteLabeller | None:
    """Trains on ``windows`` random windows from each of at most ``documents`` labelled documents.

    ``docs`` has ``doc_id, text, lang``; rows without text or language are left out. None
    if no row is left.
    """
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & (F.length("text") > 0))
    room = F.greatest(F.length("text") - window, F.lit(0)) + 1
    places = [F.pmod(F.xxhash64("doc_id", F.lit(seed + k)), room) + 1 for k in range(windows)]
    rows = (seeded_sample(known, documents, seed)
            .select("doc_id", "lang", F.array(*[F.substr("text", p.cast("int"), F.lit(window)) for p in places]).alias("parts"))
            .orderBy("doc_id", "lang").collect())
    if not rows:
        return None
    labels = sorted({r.lang for r in rows})
    texts = [(labels.index(r.lang), part.lower().encode()[:window].ljust(window)) for r in rows for part in r.parts]
    return ByteLabeller(labels, seed=seed).fit(
        np.frombuffer(b"".join(t for _, t in texts), np.uint8).reshape(-1, window),
        np.array([k for k, _ in texts]), steps=steps, seed=seed)


def identify_languages(docs: DataFrame, model: ByteLabeller | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the pooled probability of that language.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there
    is no model.
    """

    def label(texts: list[str | None]) -> dict:
        lang, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
        written = [k for k, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
        if written:
            pooled = model.pool([texts[k] for k in written])
            for k, best, p in zip(written, pooled.argmax(axis=1), pooled.max(axis=1)):
                lang[k], score[k] = model.labels[best], min(1.0, float(p))
        return {"lang_pred": lang, "score": score}

    return with_text_results(docs, label, "lang_pred string, score double", keep)
