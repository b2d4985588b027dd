"""Text quality by attention over passages, learned from document labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.labelled import labelled_sample

#: A passage is a line, cut after so many bytes.
PASSAGE_BYTES = 1000
#: Texts are encoded together up to so many bytes, and longer texts in pieces.
BLOCK_BYTES = 1 << 21
#: How far back a repeated word is looked for.
LAGS = (1, 2, 3, 4, 6, 8)

# Classes of bytes: what kinds of characters follow each other tells prose from junk.
_KINDS = ["\n", " \t\r", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",;:", "!?", "|",
          "%$&#*@", "'\"()[]{}<>", "-/_\\+=~^`"]
_CLASS = np.full(256, 12, "u1")
for _k, _chars in enumerate(_KINDS):
    _CLASS[list(_chars.encode())] = _k
_CLASS[128:192], _CLASS[192:] = 13, 14
_N = 15
FEATURES = _N * _N + len(LAGS) + 2
_MIX = np.random.default_rng(7).integers(1, 1 << 62, 256, dtype="u8")
_MIX[list(b" \t\r\n")] = 0


def _encode(data: bytes) -> np.ndarray:
    """One row of features for each passage of some lines; ``data`` ends with a line break."""
    raw = np.frombuffer(data, "u1")
    ends = np.flatnonzero(raw == 10) + 1
    if not len(ends) or ends[-1] != len(raw):
        ends = np.append(ends, len(raw))
    lengths = np.diff(ends, prepend=0)
    pieces = -(-lengths // PASSAGE_BYTES)
    last = np.cumsum(pieces) - 1
    sizes = np.full(int(pieces.sum()), PASSAGE_BYTES)
    sizes[last] = lengths - (pieces - 1) * PASSAGE_BYTES
    n = len(sizes)
    passage = np.repeat(np.arange(n, dtype="i4"), sizes)
    kind = _CLASS[raw].astype("i4")
    pairs = passage * (_N * _N) + kind * _N + np.append(kind[1:], 0)
    shares = np.sqrt(np.bincount(pairs, minlength=n * _N * _N).reshape(n, -1) / sizes[:, None])

    blank = kind <= 1
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    words = np.add.reduceat(_MIX[raw], starts) if len(starts) else np.zeros(0, "u8")
    owner = passage[starts]
    count = np.bincount(owner, minlength=n)
    again = []
    for lag in LAGS:
        same = np.zeros(len(words))
        same[lag:] = words[lag:] == words[:-lag] if len(words) > lag else same[lag:]
        again.append(np.bincount(owner, same, minlength=n) / np.maximum(count, 1))
    return np.column_stack([shares, *again, np.log1p(sizes) / 5, np.log1p(sizes / np.maximum(count, 1)) / 3]).astype("f4")


def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of some texts, and the row where each text begins."""
    rows: list[np.ndarray] = []
    begins = np.zeros(len(texts), "i8")
    n = 0
    for i, text in enumerate(texts):
        begins[i] = n
        text = (text or b"") + b"\n"
        for at in range(0, len(text), BLOCK_BYTES):
            rows.append(_encode(text[at : at + BLOCK_BYTES]))
            n += len(rows[-1])
    return (np.concatenate(rows) if rows else np.zeros((0, FEATURES), "f4")), begins


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Passage encoder, gated attention and classifier; ``weights`` holds its matrices."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def forward(self, x: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
        encoder, bias, gate_a, gate_b, attention, out, out_bias = self.weights
        hidden = np.tanh(x @ encoder + bias)
        a, b = np.tanh(hidden @ gate_a), _sigmoid(hidden @ gate_b)
        energy = (a * b) @ attention
        sizes = np.diff(np.append(begins, len(x)))
        share = np.exp(energy - np.repeat(np.maximum.reduceat(energy, begins), sizes))
        share /= np.repeat(np.add.reduceat(share, begins), sizes)
        pooled = np.add.reduceat(hidden * share[:, None], begins, axis=0)
        return hidden, a, b, share, pooled, _sigmoid(pooled @ out + out_bias[0]), sizes

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        if not self.weights:
            return np.full(len(texts), float(self.mean[0]))
        out, group, size = np.zeros(len(texts)), [], 0
        for i, text in enumerate(texts):
            group.append(i)
            size += len(text or b"")
            if size >= BLOCK_BYTES or i == len(texts) - 1:
                x, begins = encode([texts[k] for k in group])
                out[group] = self.forward((x - self.mean) / self.scale, begins)[5]
                group, size = [], 0
        return out


def fit(sample: list[tuple[bytes, int]], hidden: int = 24, gates: int = 12, epochs: int = 40, batch: int = 128) -> QualityModel:
    """Learn encoder, attention and classifier together from texts with labels.

    With one label only, or no sample, every text gets the same score.
    """
    labels = np.array([float(y) for _, y in sample])
    if len(set(labels)) < 2:
        return QualityModel(np.array([(labels.sum() + 0.5) / (len(labels) + 1)]), np.ones(1), [])
    x, begins = encode([t for t, _ in sample])
    mean, scale = x.mean(0), x.std(0) + 0.02
    x = (x - mean) / scale
    ends = np.append(begins[1:], len(x))
    rng = np.random.default_rng(11)
    shapes = [(FEATURES, hidden), (hidden,), (hidden, gates), (hidden, gates), (gates,), (hidden,), (1,)]
    weights = [(rng.normal(0, s[0] ** -0.5, s) if len(s) == 2 or s[0] > 1 else np.zeros(s)).astype("f4") for s in shapes]
    weights[1][:] = 0
    model = QualityModel(mean, scale, weights)
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            part = np.concatenate([x[begins[i] : ends[i]] for i in chosen])
            part_begins = np.append(0, np.cumsum(ends[chosen] - begins[chosen])[:-1])
            hid, a, b, share, pooled, p, sizes = model.forward(part, part_begins)
            error = (p - labels[chosen]) / len(chosen)
            to_pooled = np.repeat(error[:, None] * weights[5], sizes, axis=0)
            to_share = (to_pooled * hid).sum(1)
            to_energy = share * (to_share - np.repeat(np.add.reduceat(share * to_share, part_begins), sizes))
            to_a = to_energy[:, None] * weights[4] * b * (1 - a * a)
            to_b = to_energy[:, None] * weights[4] * a * b * (1 - b)
            to_hidden = (to_pooled * share[:, None] + to_a @ weights[2].T + to_b @ weights[3].T) * (1 - hid * hid)
            slopes = [part.T @ to_hidden, to_hidden.sum(0), hid.T @ to_a, hid.T @ to_b, (a * b).T @ to_energy,
                      pooled.T @ error, error.sum(keepdims=True)]
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for w, g, m, v in zip(weights, slopes, first, second):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 5_000) -> QualityModel:
    """Train on at most ``most`` labelled documents, drawn by a hash of their ids."""
    return fit(labelled_sample(docs, labels, label, most))


def quality(text: str | Column, model: QualityModel) -> Column:
    """Probability, from 0 to 1, that a whole text is good; null counts as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(list(texts)), dtype="float64")

    return scored((F.col(text) if isinstance(text, str) else text).cast("binary"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return docs.where(quality("text", model) >= threshold)
