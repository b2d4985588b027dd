"""Nearest neighbours by randomly rotated one-bit codes.

A vector, less the centre and rotated at random, is kept as the signs of its
components and two correction scalars. These give an unbiased estimate of its
inner product with a query and a bound on the error, so only vectors whose upper
bound reaches the best exact scores so far are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.llm.staging import stored

#: Standard errors that the bound allows for.
CONFIDENCE = 2.5
#: Rows of the index, and queries, that are compared at once.
ROWS, QUERIES = 2048, 1024
#: Queries that each task holds while it reads its part of the index.
QUERIES_AT_ONCE = 16_384
_SAMPLE = 10_000


def _rotation(dimension: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(dimension).normal(size=(dimension, dimension)))
    return q * np.sign(np.diag(r))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (packed doubles) of the vectors that can be compared.

    Left out are rows without an id and vectors that are null, empty, zero or
    hold null or non-finite components. When lengths differ, those of the most
    frequent length stay, the shorter on ties.
    """
    values = F.col("embedding").cast("array<double>")
    infinite = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    clean = vectors.select("vec_id", values.alias("embedding")).where(
        "vec_id IS NOT NULL AND size(embedding) > 0"
    ).where(~F.exists("embedding", infinite) & F.exists("embedding", lambda x: x != 0))
    lengths = clean.groupBy(F.size("embedding").alias("length")).count()
    length = lengths.orderBy(F.desc("count"), "length").limit(1).collect()
    same = clean.where(F.size("embedding") == (length[0]["length"] if length else 0))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"vec_id": rows["vec_id"], "vector": [np.asarray(v, "<f8").tobytes() for v in rows["embedding"]]})

    return same.mapInPandas(pack, "vec_id long, vector binary")


@dataclass(frozen=True)
class VectorIndex:
    """``rows`` has ``vec_id, vector, code, length, agreement`` of each usable vector.

    ``length`` is the distance from ``centre``, and ``agreement`` the cosine
    between the rotated vector and its signs, which are packed in ``code``.
    """

    rows: DataFrame
    centre: np.ndarray


def build_index(vectors: DataFrame) -> VectorIndex:
    """Index every usable vector of ``vectors`` (``vec_id`` and ``embedding``).

    The centre is the mean of at most 10,000 vectors, drawn by a hash of their ids.
    """
    packed = stored(usable_vectors(vectors), "vectors")
    sample = packed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(_SAMPLE).select("vector").collect()
    centre = np.mean([np.frombuffer(r["vector"], "<f8") for r in sample], axis=0) if sample else np.zeros(1)
    rotation = _rotation(len(centre))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                moved = (np.stack([np.frombuffer(v, "<f8") for v in rows["vector"]]) - centre) @ rotation
                length = np.sqrt((moved**2).sum(1))
                agreement = np.abs(moved).sum(1) / np.maximum(length, 1e-300) / np.sqrt(moved.shape[1])
                codes = [bytes(c) for c in np.packbits(moved > 0, axis=1)]
                yield rows.assign(code=codes, length=length, agreement=np.where(length > 0, agreement, 1.0))

    columns = "vec_id long, vector binary, code binary, length double, agreement double"
    return VectorIndex(stored(packed.mapInPandas(encode, columns), "vector-index"), centre)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` of each query: highest score, then smallest id."""
    found = found[np.lexsort((found["id"], -found["score"], found["query"]))]
    place = np.arange(len(found)) - np.searchsorted(found["query"], found["query"])
    return found[place < k]


_FOUND = np.dtype([("query", "i8"), ("id", "i8"), ("score", "f8")])


def _exact(queries: np.ndarray, at: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Inner products of chosen pairs on the original vectors, some at a time."""
    step = 1 << 15
    parts = [np.einsum("ij,ij->i", queries[at[i : i + step]], vectors[row[i : i + step]]) for i in range(0, len(at), step)]
    return np.concatenate(parts) if parts else np.zeros(0)


class _Search:
    """The best rows so far for a block of queries, over the rows of one task."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.rotated = queries @ rotation
        self.offset = queries @ centre
        self.norm = np.sqrt((queries**2).sum(1))
        self.found = np.zeros(0, _FOUND)
        self.least = np.full(len(ids), -np.inf)

    def _add(self, at: np.ndarray, row: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        new = np.zeros(len(at), _FOUND)
        new["query"], new["id"], new["score"] = at, ids[row], _exact(self.queries, at, vectors, row)
        self.found = _best(np.concatenate([self.found, new[new["score"] >= self.least[at]]]), self.k)
        counts = np.bincount(self.found["query"], minlength=len(self.ids))
        full = np.flatnonzero(counts >= self.k)
        self.least[full] = self.found["score"][np.cumsum(counts)[full] - 1]

    def read(self, ids: np.ndarray, vectors: np.ndarray, signs: np.ndarray, length: np.ndarray, agreement: np.ndarray) -> None:
        dimension = vectors.shape[1]
        scale = length / agreement / np.sqrt(dimension)
        estimate = self.rotated @ (signs * scale[:, None]).T + self.offset[:, None]
        spread = length * np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement / np.sqrt(max(dimension - 1, 1))
        upper = estimate + CONFIDENCE * self.norm[:, None] * spread + 1e-9
        other = self.ids[:, None] != ids
        upper[~other] = -np.inf
        if len(ids) > self.k:  # the most promising rows first, which raises the bar for the rest
            first = np.argpartition(-upper, self.k, axis=1)[:, : self.k]
        else:
            first = np.tile(np.arange(len(ids)), (len(self.ids), 1))
        at, row = np.repeat(np.arange(len(self.ids)), first.shape[1]), first.ravel()
        keep = other[at, row]
        self._add(at[keep], row[keep], ids, vectors)
        upper[at, row] = -np.inf
        at, row = np.nonzero((upper >= self.least[:, None]) & (upper > -np.inf))
        self._add(at, row, ids, vectors)


def search(index: VectorIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of the index with the largest inner product for each query.

    ``queries`` has ``vec_id`` and ``vector`` as in the index. A row with the
    query's own id is no candidate. Returns ``query_id, rank, vec_id, score``,
    nearest first and smaller ids first on ties; scores are exact. Of a repeated
    query id, the first vector in byte order asks.

    Queries go to the tasks some thousands at a time, and each task reads its own
    part of the index in blocks; only the best rows of each part are shuffled.
    """
    asked = stored(queries.groupBy("vec_id").agg(F.min(F.hex("vector")).alias("v")).select("vec_id", F.unhex("v").alias("vector")), "queries")
    parts = -(-asked.count() // QUERIES_AT_ONCE)
    found = None
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).collect()
        ids = np.array([r["vec_id"] for r in rows], "i8")
        vectors = np.stack([np.frombuffer(r["vector"], "<f8") for r in rows]) if rows else np.zeros((0, 1))
        centre = index.centre
        shared = index.rows.sparkSession.sparkContext.broadcast((ids, vectors))

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ids, vectors = shared.value
            blocks: list[_Search] = []
            for rows in batches:
                for at in range(0, len(rows), ROWS):
                    some = rows.iloc[at : at + ROWS]
                    stored_vectors = np.stack([np.frombuffer(v, "<f8") for v in some["vector"]])
                    dimension = stored_vectors.shape[1]
                    if not blocks:
                        rotation = _rotation(dimension)
                        blocks = [_Search(ids[i : i + QUERIES], vectors[i : i + QUERIES], centre, rotation, k) for i in range(0, len(ids), QUERIES)]
                    packed = np.frombuffer(b"".join(some["code"]), "u1").reshape(len(some), -1)
                    signs = np.unpackbits(packed, axis=1, count=dimension) * 2.0 - 1
                    for block in blocks:
                        block.read(some["vec_id"].to_numpy(), stored_vectors, signs, some["length"].to_numpy(), some["agreement"].to_numpy())
            for block in blocks:
                yield pd.DataFrame({"query_id": block.ids[block.found["query"]], "vec_id": block.found["id"], "score": block.found["score"]})

        near = stored(index.rows.mapInPandas(scan, "query_id long, vec_id long, score double"), "neighbours")
        found = near if found is None else found.unionByName(near)
    if found is None:
        found = index.rows.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
