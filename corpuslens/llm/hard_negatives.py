"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Each vector is rotated at random and kept as a few codes of one bit per
dimension, each for what the codes before it leave over, with its alignment to
the vector. Counting equal bits estimates an inner product, and by the
Cauchy-Schwarz inequality the length of what is left over bounds the error. Only
rows whose interval allows a place in the result are scored in full, so results
are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.llm.staging import stored
from corpuslens.llm.whole_vectors import unpacked, whole_vectors

#: Codes per vector, and bits per dimension of an anchor.
CODES, PLANES = 4, 6
#: Rows and anchors that are compared at once, and anchors that each task holds while it reads its rows.
ROWS, ANCHORS, ANCHORS_AT_ONCE = 512, 512, 8192


def rotation(dimension: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dimension).normal(size=(dimension, dimension)))
    return q * np.sign(np.diag(r))


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits of each row in 64-bit words, the last one filled up with zeros."""
    packed = np.packbits(bits, axis=-1)
    filled = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), "u1")
    filled[..., : packed.shape[-1]] = packed
    return filled.view("<u8")


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (row, code, word), their alignments, and the length of what they leave over.

    The vector is the sum of alignment times signs over its codes, plus the rest.
    """
    rest, codes, alignments = rotated.copy(), [], []
    for _ in range(CODES):
        alignment = np.abs(rest).mean(1)
        codes.append(_words(rest > 0))
        rest -= alignment[:, None] * np.where(rest > 0, 1.0, -1.0)
        alignments.append(alignment)
    return np.stack(codes, 1), np.stack(alignments, 1), np.sqrt((rest**2).sum(1))


class _Anchors:
    """Anchors as planes of bits, to be compared with codes by counting bits."""

    def __init__(self, vectors: np.ndarray):
        rotated = vectors @ rotation(vectors.shape[1])
        self.length = np.sqrt((rotated**2).sum(1))
        self.low = rotated.min(1)
        self.step = np.maximum(rotated.max(1) - self.low, 1e-9) / ((1 << PLANES) - 1)
        levels = np.rint((rotated - self.low[:, None]) / self.step[:, None]).astype("u1")
        self.planes = [_words(levels >> p & 1) for p in range(PLANES)]
        rounded = self.low[:, None] + self.step[:, None] * levels
        self.total = rounded.sum(1)
        self.lost = np.sqrt(((rotated - rounded) ** 2).sum(1))

    def bounds(self, codes: np.ndarray, alignments: np.ndarray, left_over: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest possible inner product of each anchor with each row."""
        estimate = np.zeros((len(self.length), len(codes)))
        ones = np.bitwise_count(codes).sum(2, dtype="i8")
        for code in range(CODES):
            common = np.zeros(estimate.shape)
            for p, plane in enumerate(self.planes):
                for word in range(codes.shape[2]):
                    common += np.bitwise_count(plane[:, None, word] & codes[None, :, code, word]) * float(1 << p)
            # The anchor's sum where the code has ones counts twice: signs are +1 there and -1 elsewhere.
            positive = self.low[:, None] * ones[:, code] + self.step[:, None] * common
            estimate += alignments[:, code] * (2 * positive - self.total[:, None])
        error = self.length[:, None] * left_over + self.lost[:, None] * (lengths + left_over)
        error += 1e-9 * (1 + self.length[:, None] * lengths)
        return estimate - error, estimate + error


def index_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and whole ``vector`` of each usable row, with its ``codes``, ``alignments`` and ``left_over``.

    Rows without an id or a label, and those without a usable vector (see
    ``whole_vectors``), are left out. Of rows that share an id, the one with the
    smallest label, then vector in byte order, stays.
    """
    whole = whole_vectors(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL"), "vec_id", "label")
    one = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    def add_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = unpacked(rows["vector"].tolist())
                codes, alignments, left_over = encode(x @ rotation(x.shape[1]))
                packed = {"codes": [c.tobytes() for c in codes], "alignments": [a.tobytes() for a in alignments]}
                yield rows.assign(**packed, left_over=left_over)

    kinds = ", ".join(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    return stored(one.mapInPandas(add_codes, f"{kinds}, vector binary, codes binary, alignments binary, left_over double"), "coded-vectors")


class _Requests:
    """What is asked of some anchors: the ``k`` highest scores within given limits, and the best rows so far."""

    def __init__(self, rows: list[dict], k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        self.ids, self.labels = (np.array([r[c] for r in rows]) for c in ("vec_id", "label"))
        self.vectors = unpacked([r["vector"] for r in rows])
        self.anchors = _Anchors(self.vectors)
        limits = [(i, limit["name"], limit["least"], limit["most"]) for i, r in enumerate(rows) for limit in r["limits"]]
        self.owner, self.name, self.least, self.most = np.array(limits, "i8").reshape(-1, 4).T
        # The requests of an anchor follow each other; their places in its list tell them apart.
        self.place = np.arange(len(limits)) - np.searchsorted(self.owner, self.owner)
        self.bar = self.least.copy()
        self.found = np.zeros((0, 3), "i8")  # request, score, id

    def read(self, rows: pd.DataFrame) -> None:
        """Look at more rows of the index."""
        vectors, ids = unpacked(rows["vector"].tolist()), rows["vec_id"].to_numpy()
        codes = np.frombuffer(b"".join(rows["codes"]), "<u8").reshape(len(rows), CODES, -1)
        alignments = np.frombuffer(b"".join(rows["alignments"])).reshape(len(rows), CODES)
        low, high = self.anchors.bounds(codes, alignments, rows["left_over"].to_numpy(), np.sqrt((vectors.astype(float) ** 2).sum(1)))
        allowed = (self.labels[:, None] == rows["label"].to_numpy()) == self.same_label
        allowed &= self.ids[:, None] != ids
        slots = [np.flatnonzero(self.place == place) for place in range(self.place.max(initial=-1) + 1)]
        asked = np.zeros(allowed.shape, bool)
        for slot in slots:
            at = self.owner[slot]
            asked[at] |= (high[at] >= self.bar[slot, None]) & (low[at] <= self.most[slot, None])
        anchor, row = np.nonzero(asked & allowed)
        score = np.einsum("ij,ij->i", self.vectors[anchor], vectors[row])
        new = [self.found]
        for slot in slots:
            request = np.full(len(self.ids), -1)
            request[self.owner[slot]] = slot
            request = request[anchor]
            fits = (request >= 0) & (score >= self.bar[request]) & (score <= self.most[request])
            new.append(np.stack([request[fits], score[fits], ids[row[fits]]], 1))
        found = np.concatenate(new)
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        self.found = found[np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0]) < self.k]
        counts = np.bincount(self.found[:, 0], minlength=len(self.bar))
        full = np.flatnonzero(counts == self.k)
        self.bar[full] = self.found[np.cumsum(counts)[full] - 1, 1]

    def best(self) -> pd.DataFrame:
        request, score, ids = self.found.T
        return pd.DataFrame({"anchor_id": self.ids[self.owner[request]], "name": self.name[request], "vec_id": ids, "score": score})


def _search(index: DataFrame, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows for each request, highest score first: ``anchor_id, name, rank, vec_id, score``.

    ``asked`` has the anchors' ``vec_id, label, vector`` and ``limits``, an array of
    requests (``name, least, most``: the scores allowed). Anchors go to the tasks some
    thousands at a time, and each task reads its own part of the index in blocks.
    """
    asked = stored(asked.select("vec_id", "label", "vector", "limits"), "anchors")
    parts = -(-asked.count() // ANCHORS_AT_ONCE)
    found = index.select(F.col("vec_id").alias("anchor_id"), F.col("vec_id").alias("name"), "vec_id", F.col("vec_id").alias("score")).limit(0)
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).collect()
        shared = index.sparkSession.sparkContext.broadcast([r.asDict(recursive=True) for r in rows])

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            blocks = [_Requests(shared.value[i : i + ANCHORS], k, same_label) for i in range(0, len(shared.value), ANCHORS)]
            for rows in batches:
                for at in range(0, len(rows), ROWS):
                    for block in blocks:
                        block.read(rows.iloc[at : at + ROWS])
            for block in blocks:
                yield block.best()

        near = index.mapInPandas(scan, "anchor_id long, name long, vec_id long, score long")
        found = found.unionByName(stored(near, "near-anchors"))
    order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """Hard negatives for each anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` tells from
    ``vec_id`` which rows are anchors. Vectors are compared by the inner product
    of their whole components (see ``index_vectors``, which also tells what rows take
    part). An anchor's positives are the ``positives`` highest-scoring other rows of its label;
    a positive's negatives are the ``negatives`` highest-scoring rows of other labels
    whose score is between ``least_percent`` and ``most_percent`` of the positive's. Ties
    go to smaller ids. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; anchors without positives or negatives have no rows.
    """
    index = index_vectors(vectors)
    anchors = index.where(anchor)
    everything = F.struct(F.lit(0).cast("long").alias("name"), F.lit(-(1 << 63)).alias("least"), F.lit((1 << 63) - 1).alias("most"))
    near = _search(index, anchors.withColumn("limits", F.array(everything)), positives, True)
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    exact = F.col("positive_score").cast("decimal(20,0)")
    limits = F.struct(
        F.col("positive_id").alias("name"),
        F.ceil(exact * least_percent / 100).cast("long").alias("least"),
        F.floor(exact * most_percent / 100).cast("long").alias("most"),
    )
    asked = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(limits).alias("limits"))
    found = _search(index, anchors.join(asked, "vec_id"), negatives, False)
    return found.withColumnRenamed("name", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
