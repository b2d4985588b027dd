"""Toxic passages by maximum-scoring segments over token log-odds."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.labelled import labelled_sample

#: Lengths in bytes of the word beginnings that can carry a score.
SHORTEST, LONGEST = 3, 10
#: Weight, in documents, of the prior that a longer beginning takes from the shorter one.
PRIOR = 2.0
#: Log-odds that a word must exceed to count as toxic.
MARGIN = 3.0
#: Score of every other token: passages end where toxic words grow rare.
GAP = -0.3
#: Highest score of a word.
HIGHEST = 8.0
#: Documents with a beginning before it is looked at.
LEAST_DOCUMENTS = 3
_CACHED_WORDS = 400_000

# Lowers ASCII letters; turns ASCII punctuation and control characters into spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def tokens(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Segment:
    first: int
    last: int
    score: float


def maximal_segments(positions: list[int], scores: list[float], gap: float) -> list[Segment]:
    """All maximal scoring segments of a token sequence, in linear time.

    ``positions`` and ``scores`` list the tokens with a positive score; each
    other token scores ``gap``, which is negative.
    """
    found: list[list[float]] = []  # first, last, total before, total after, index of the nearest with a lower total before
    total, at = 0.0, 0
    for position, score in zip(positions, scores):
        total += gap * (position - at)
        at = position + 1
        first, before = position, total
        total += score
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = int(found[k][4])
            if k < 0 or found[k][3] >= total:
                found.append([first, position, before, total, k])
                break
            first, before = int(found[k][0]), found[k][2]
            del found[k:]
    return [Segment(int(a), int(b), after - before) for a, b, before, after, _ in found]


class _WordScores(dict):
    """Score of each word seen, from the longest known beginning."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = 0.0
        for k in range(min(LONGEST, len(word)), SHORTEST - 1, -1):
            if word[:k] in self.weights:
                value = self.weights[word[:k]]
                break
        self[word] = value
        return value


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings, and how segment scores spread by chance.

    In a clean text of m tokens, ``size * m * exp(-rate * s)`` segments with a
    score of s or more are expected; ``slope`` and ``offset`` turn the summed
    evidence into a probability.
    """

    weights: dict[bytes, float]
    rate: float
    size: float
    slope: float
    offset: float

    def segments(self, words: list[bytes], known: _WordScores) -> list[Segment]:
        values = np.fromiter(map(known.__getitem__, words), "f4", len(words))
        hits = np.flatnonzero(values > 0)
        return maximal_segments(hits.tolist(), values[hits].tolist(), GAP) if len(hits) else []

    def surprise(self, segment: Segment, n_words: int) -> float:
        """Minus the logarithm of the number of such segments expected by chance."""
        return self.rate * segment.score - math.log(self.size * max(n_words, 1))

    def evidence(self, words: list[bytes], known: _WordScores) -> float:
        rare = [min(self.surprise(s, len(words)), 500.0) for s in self.segments(words, known)]
        return math.log1p(math.fsum(map(math.exp, rare)))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * evidence + self.offset))))


def _weights(toxic: list[bytes], clean: list[bytes]) -> dict[bytes, float]:
    """Log-odds of word beginnings, each with the shorter beginning as its Dirichlet prior."""
    seen: dict[bytes, int] = {}
    for k in range(SHORTEST, LONGEST + 1):  # a longer beginning is never more frequent than a shorter one
        level: Counter[bytes] = Counter()
        for text in toxic:
            level.update({w[:k] for w in tokens(text) if len(w) >= k and (k == SHORTEST or w[: k - 1] in seen)})
        seen.update((b, n) for b, n in level.items() if n >= LEAST_DOCUMENTS)
    in_clean: Counter[bytes] = Counter()
    for text in clean:
        found = set()
        for word in set(tokens(text)):
            for k in range(SHORTEST, min(LONGEST, len(word)) + 1):
                if word[:k] not in seen:
                    break
                found.add(word[:k])
        in_clean.update(found)
    base = len(toxic) / (len(toxic) + len(clean))
    share: dict[bytes, float] = {}
    for b in sorted(seen, key=len):
        prior = share.get(b[:-1], base)
        share[b] = (seen[b] + PRIOR * prior) / (seen[b] + in_clean[b] + PRIOR)
    prior_odds = math.log(base / (1 - base)) + MARGIN
    odds = {b: min(math.log(p / max(1 - p, 1e-9)) - prior_odds, HIGHEST) for b, p in share.items()}
    # A longer beginning without a score of its own is kept where it overrules a shorter one.
    return {b: max(s, 0.0) for b, s in odds.items() if s > 0 or any(odds[b[:k]] > 0 for k in range(SHORTEST, len(b)))}


def _chance_rate(clean: list[bytes], weights: dict[bytes, float]) -> float:
    """The positive root of E[exp(rate * score)] = 1 over the tokens of clean texts."""
    known = _WordScores(weights)
    scores = Counter(round(known[w], 2) for text in clean for w in tokens(text))
    total = sum(scores.values()) + 1
    scores[max([1.0, *weights.values()])] += 1  # so that there is a root when clean texts hold no such word
    shares = [(s if s > 0 else GAP, n / total) for s, n in scores.items()]
    low, high = 1e-6, 50.0
    for _ in range(80):
        middle = (low + high) / 2
        if sum(n * math.exp(min(middle * s, 700.0)) for s, n in shares) > 1:
            high = middle
        else:
            low = middle
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (at least 0) and offset of a ridge logistic fit in one variable."""
    design, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    penalty = np.diag([0.05, 0.05])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - penalty @ weights
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        weights += np.clip(step, -2, 2)
    return max(float(weights[0]), 0.0), float(weights[1])


def fit(sample: list[tuple[bytes, int]]) -> ToxicityModel:
    """Train on texts with labels: two thirds give the weights, the rest the calibration.

    Without both labels in the sample every text gets the same score: the share
    of toxic texts in the sample, or 0.5 without any.
    """
    check = sample[2::3]
    learn = sample[0::3] + sample[1::3]
    toxic, clean = ([t for t, y in learn if bool(y) == kind] for kind in (True, False))
    if not toxic or not clean:
        share = (sum(y for _, y in sample) + 0.5) / (len(sample) + 1)
        return ToxicityModel({}, 1.0, 1.0, 0.0, math.log(share / (1 - share)))
    weights = _weights(toxic, clean)
    rate = _chance_rate([t for t, y in check if not y] or clean, weights)
    model = ToxicityModel(weights, rate, 1 - math.exp(rate * GAP), 1.0, 0.0)
    known = _WordScores(weights)
    evidence = np.array([model.evidence(tokens(t), known) for t, _ in check or learn])
    slope, offset = _logistic(evidence, np.array([float(y) for _, y in check or learn]))
    return ToxicityModel(weights, rate, model.size, slope, offset)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 12_000) -> ToxicityModel:
    """Train on at most ``most`` labelled documents, drawn by a hash of their ids."""
    return fit(labelled_sample(docs, labels, label, most))


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Probability, from 0 to 1, that a whole text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WordScores(model.weights)
        for texts in batches:
            yield pd.Series([model.probability(model.evidence(tokens(t), known)) for t in texts], dtype="float64")

    return scored((F.col(text) if isinstance(text, str) else text).cast("binary"))


def toxic_passages(docs: DataFrame, model: ToxicityModel, most_expected: float = 0.01) -> DataFrame:
    """Every significant toxic passage: ``doc_id, first_word, last_word, score, expected``.

    Words count from 0. A passage is significant when at most ``most_expected``
    passages with its score are expected by chance in a clean text of that length.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordScores(model.weights)
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                words = tokens(text)
                for s in model.segments(words, known):
                    expected = math.exp(-model.surprise(s, len(words)))
                    if expected <= most_expected:
                        out.append((doc_id, s.first, s.last, s.score, expected))
            yield pd.DataFrame(out, columns=["doc_id", "first_word", "last_word", "score", "expected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        search, f"doc_id {kind}, first_word long, last_word long, score double, expected double"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.where(toxicity("text", model) < threshold)
