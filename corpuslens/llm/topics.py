"""Topics of documents, for keeping related documents together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Topics, and how many of a document's nearest ones decide its place.
TOPICS, NEAREST = 64, 4
_ROUNDS = 8


@dataclass(frozen=True)
class Topics:
    """``weights`` holds each term's weight (its inverse document frequency) and ``centres`` its share in each topic."""

    weights: np.ndarray
    centres: np.ndarray

    def place(self, terms: np.ndarray, counts: np.ndarray) -> int:
        """A number that is close for documents with the same nearest topics, in the same order."""
        weights = (1 + np.log(counts)) * self.weights[terms]
        nearest = np.argsort(-(weights.astype("f4") @ self.centres[terms]), kind="stable")[:NEAREST]
        place = 0
        for topic in nearest.tolist():
            place = place * TOPICS + topic
        return place


def fit_topics(documents: list[tuple[np.ndarray, np.ndarray]], n_terms: int) -> Topics:
    """Spherical k-means over some documents, each given as its distinct terms and their counts."""
    frequency = np.zeros(n_terms)
    for terms, _ in documents:
        frequency[terms] += 1
    weights = np.log((len(documents) + 1) / (frequency + 1)).astype("f4")
    lengths = np.array([len(t) for t, _ in documents], int)
    term = np.concatenate([t for t, _ in documents] or [np.zeros(0, int)])
    value = (1 + np.log(np.concatenate([c for _, c in documents] or [np.ones(0)]))) * weights[term]
    owner = np.repeat(np.arange(len(documents)), lengths)
    norm = np.sqrt(np.bincount(owner, value**2, len(documents)))
    value = (value / np.maximum(norm, 1e-9)[owner]).astype("f4")

    group = np.arange(len(documents)) % TOPICS  # the first documents of the topics, then their members
    members = np.arange(len(documents)) < TOPICS
    centres = np.zeros((n_terms, TOPICS), "f4")
    begins = np.cumsum(lengths) - lengths
    for _ in range(_ROUNDS):
        for topic in np.unique(group[members]):
            chosen = (members & (group == topic))[owner]
            centre = np.bincount(term[chosen], value[chosen], n_terms)
            centres[:, topic] = centre / max(np.sqrt((centre**2).sum()), 1e-9)
        group = np.array([np.argmax(value[b : b + n] @ centres[term[b : b + n]]) for b, n in zip(begins, lengths)], int)
        members = np.ones(len(documents), bool)
    return Topics(weights, centres)
