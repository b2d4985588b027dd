"""Training sequences of lexically related documents.

Documents are tokenized and sorted by their nearest topics, so that related ones
stand together, and cut into shards. Within its shard, each window starts with a
seed document and is filled with its nearest unused neighbours by BM25, so that a
model sees related texts together. No window holds two copies of one text;
copies are dealt to different shards.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.staging import stored
from corpuslens.llm.topics import NEAREST, TOPICS, Topics, fit_topics

# How byte-level BPE vocabularies of this kind split a text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"""
_AHEAD, _BLANK = r"\s+(?!\S)|", r"\s+"
_BLANKS = re.compile(r"\s\s")
#: Usual BM25 settings: saturation of repeats, and weight of a document's length.
K1, B = 1.2, 0.75
#: Documents among which neighbours are sought, and documents from which the topics are learned.
SHARD, SAMPLE = 2048, 4096
#: Documents of a shard that are compared with the seeds at once.
BLOCK = 256
#: Most seeds of a round, and most neighbours listed for all of them together.
SEEDS, LISTED = 1 << 13, 1 << 18
#: Most frequent terms, which are compared as a matrix; the others through their postings.
FREQUENT = 640
#: First number of the sequences made of ends of documents.
_MIXED = 1 << 62


class Tokenizer:
    """Encodes texts with a byte-level BPE vocabulary given as a file of ranks.

    Splitting is faster without looking ahead, which only matters where two
    blanks stand together, so most texts take the plain pattern.
    """

    def __init__(self, ranks: bytes, end_of_text: str = "<|endoftext|>"):
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        special = {end_of_text: len(merges)}
        self.full, self.plain = (
            tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=merges, special_tokens=special) for p in (_PATTERN + _AHEAD + _BLANK, _PATTERN + _BLANK)
        )

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; the end-of-text mark in a text is that token."""
        encoding = self.full if _BLANKS.search(text or "") else self.plain
        return encoding.encode_to_numpy(text or "", allowed_special="all", disallowed_special=())


def _sampled_topics(docs: DataFrame, ranks: bytes, most: int = SAMPLE) -> Topics:
    """Topics of at most ``most`` documents, drawn by a hash of their ids.

    The driver receives the distinct token ids of each and their counts.
    """
    chosen = docs.select(F.col("doc_id").alias("_id")).where("_id IS NOT NULL").distinct().orderBy(F.xxhash64("_id"), "_id").limit(most)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(ranks)
        for rows in batches:
            counted = [np.unique(tokenizer.encode(text), return_counts=True) for text in rows["text"]]
            yield pd.DataFrame({"terms": [t.astype("<i8").tobytes() for t, _ in counted], "counts": [n.astype("<i8").tobytes() for _, n in counted]})

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text")
    found = texts.mapInPandas(count, "terms binary, counts binary").limit(most).collect()
    return fit_topics([(np.frombuffer(r["terms"], "<i8"), np.frombuffer(r["counts"], "<i8")) for r in sorted(found)], ranks.count(b"\n") + 2)


def tokenize(docs: DataFrame, ranks_path: str, end_id: int = 0) -> DataFrame:
    """``row`` number, ``doc_id`` and packed ``ids`` of each whole text, followed by ``end_id``, and its ``place`` among the topics.

    Each task adds one last row without ids whose ``counts`` hold in how many of
    its documents each id occurs, then the numbers of its documents and tokens.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    n_ids = ranks.count(b"\n") + 2
    shared = docs.sparkSession.sparkContext.broadcast(_sampled_topics(docs, ranks))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, topics = Tokenizer(ranks), shared.value
        counts = np.zeros(n_ids + 2, "<i8")
        row = TaskContext.get().partitionId() << 40
        for rows in batches:
            encoded, places = [], []
            for text in rows["text"]:
                ids = np.append(tokenizer.encode(text), end_id).astype("<u4")
                terms, repeats = np.unique(ids, return_counts=True)
                counts[terms] += 1
                counts[n_ids:] += (1, len(ids))
                encoded.append(ids.tobytes())
                places.append(topics.place(terms, repeats))
            yield pd.DataFrame({"row": row + np.arange(len(rows)), "doc_id": rows["doc_id"], "ids": encoded, "place": places, "counts": None})
            row += len(rows)
        yield pd.DataFrame({"row": [None], "doc_id": [None], "ids": [None], "place": [None], "counts": [counts.tobytes()]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(encode, f"row long, doc_id {kind}, ids binary, place long, counts binary")


def _statistics(tokens: DataFrame) -> tuple[np.ndarray, float]:
    """Inverse document frequency of each id, and the mean length, over all documents.

    The driver receives one row per id of the vocabulary.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for counts in rows["counts"]:
                n = np.frombuffer(counts, "<i8")
                used = np.flatnonzero(n)
                yield pd.DataFrame({"id": used, "n": n[used], "size": len(n)})

    counted = tokens.where("counts IS NOT NULL").select("counts").mapInPandas(spread, "id long, n long, size long")
    rows = counted.groupBy("id").agg(F.sum("n").alias("n"), F.max("size").alias("size")).collect()
    totals = np.zeros(max((r["size"] for r in rows), default=2))
    for r in rows:
        totals[r["id"]] = r["n"]
    frequency, documents, length = totals[:-2], totals[-2], totals[-1]
    idf = np.log((documents - frequency + 0.5) / (frequency + 0.5))
    return np.maximum(idf, 0).astype("f4"), length / max(documents, 1)


class _Terms(NamedTuple):
    """Distinct terms of some documents: the document, the term and its BM25 weight there."""

    owner: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def _terms(tails: list[np.ndarray], idf: np.ndarray, mean_length: float) -> _Terms:
    lengths = np.array([len(t) for t in tails])
    owner = np.repeat(np.arange(len(tails)), lengths)
    ids = np.concatenate(tails).astype("i8")
    telling = idf[ids] > 0  # ids found in over half of all documents don't tell documents apart
    keys, repeats = np.unique(owner[telling] * len(idf) + ids[telling], return_counts=True)
    owner, term = np.divmod(keys, len(idf))
    weight = idf[term] * repeats * (K1 + 1) / (repeats + K1 * (1 - B + B * lengths[owner] / mean_length))
    return _Terms(owner.astype("<i4"), term.astype("<i4"), weight.astype("<f4"))


def _nearest_first(seed: np.ndarray, at: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` best entries of each seed, in order."""
    # Floats from 0 on sort like their bits, so one number orders by seed, then by falling score.
    order = np.argsort((seed.astype("i8") << 32) - score.astype("f4").view("i4"))
    seed = seed[order]
    kept = np.arange(len(seed)) - np.searchsorted(seed, seed) < most
    order = order[kept]
    return seed[kept], at[order], score[order]


class _Seeds:
    """Compares seeds with blocks of documents and lists the nearest ones of each seed."""

    def __init__(self, terms: _Terms, at: np.ndarray, idf: np.ndarray, most: int):
        self.at, self.most = at, most
        telling = np.flatnonzero(idf > 0)
        self.column = np.full(len(idf), -1)
        frequent = telling[np.argsort(idf[telling], kind="stable")[:FREQUENT]]
        self.column[frequent] = np.arange(len(frequent))
        column = self.column[terms.term]
        self.matrix = np.zeros((FREQUENT, len(at)), "f4")
        self.matrix[column[column >= 0], terms.owner[column >= 0]] = 1
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(terms.term[rare], kind="stable")]
        self.term, self.owner = terms.term[rare], terms.owner[rare].astype("i8")

    def scores(self, terms: _Terms, n: int) -> np.ndarray:
        """BM25 of ``n`` documents for the terms of every seed, a row for each document."""
        column = self.column[terms.term]
        often, rare = column >= 0, column < 0
        documents = np.zeros((n, FREQUENT), "f4")
        documents[terms.owner[often], column[often]] = terms.weight[often]
        scores = documents @ self.matrix
        first = np.searchsorted(self.term, terms.term[rare])
        sizes = np.searchsorted(self.term, terms.term[rare], "right") - first
        postings = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        rows = np.repeat(terms.owner[rare].astype("i8") * len(self.at), sizes)
        np.add.at(scores.reshape(-1), rows + self.owner[postings], np.repeat(terms.weight[rare], sizes))
        return scores

    def nearest(self, blocks: Iterable[tuple[np.ndarray, _Terms]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Seed, place and score of the nearest documents; blocks are places in ascending order and their terms."""
        least = np.full(len(self.at), -1, "f4")
        found = [(np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "f4"))]
        pending = 0
        for at, terms in blocks:
            scores = self.scores(terms, len(at))
            _, own, same = np.intersect1d(self.at, at, assume_unique=True, return_indices=True)
            scores[same, own] = -1
            near = scores > least
            many = np.flatnonzero(np.count_nonzero(near, axis=0) > self.most)
            if len(many):
                cut, theirs = len(at) - self.most, scores[:, many]
                near[:, many] &= theirs >= np.partition(theirs.T, cut, axis=1)[:, cut]
            place, seed = np.nonzero(near)
            found.append((seed, at[place], scores[place, seed]))
            pending += len(seed)
            if pending > LISTED // 2:
                found, pending = [_nearest_first(*map(np.concatenate, zip(*found)), self.most)], 0
                full = np.flatnonzero(np.bincount(found[0][0], minlength=len(self.at)) == self.most)
                least[full] = found[0][2][np.searchsorted(found[0][0], full, "right") - 1]
        return _nearest_first(*map(np.concatenate, zip(*found)), self.most)


def _cut(chosen: list[tuple[int, int, int]], window: int, sequence: int) -> list[tuple[int, int, int, int, int]]:
    """Lay pieces into one full window, or into sequences whose lengths are powers of two."""
    total = sum(length for _, _, length in chosen)
    sizes = [window] if total == window else [1 << k for k in reversed(range(window.bit_length())) if total >> k & 1]
    pieces = []
    for size in sizes:
        offset = 0
        while offset < size:
            document, at, length = chosen.pop(0)
            part = min(length, size - offset)
            pieces.append((document, at, part, sequence, offset))
            offset += part
            if part < length:
                chosen.insert(0, (document, at + part, length - part))
        sequence += 1
    return pieces


#: Finds the nearest of the open places for some of them: (seeds, open places, most per seed) -> as _Seeds.nearest.
_Search = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _fill_windows(
    texts: np.ndarray, lengths: np.ndarray, window: int, search: _Search
) -> Iterator[list[tuple[int, int, int, int, int]]]:
    """Lay ends of documents into sequences: (place, start, length, sequence, offset) of each piece, by rounds.

    ``texts`` tells equal texts, ``lengths`` are below ``window``. Copies of a text
    stand for each other, so the search sees one place for each text. A seed whose
    listed neighbours were taken by others in the round asks again in the next one.
    """
    members = np.flatnonzero(lengths)
    members = members[np.argsort(texts[members], kind="stable")]
    begins = np.flatnonzero(np.diff(texts[members], prepend=texts[members[:1]] ^ 1))
    # For the first place of each text: where its unused copies begin and end, and what was left of a cut one.
    following, end = np.zeros(len(texts), "i8"), np.zeros(len(texts), "i8")
    following[members[begins]], end[members[begins]] = begins, np.append(begins[1:], len(members))
    rests: dict[int, tuple[int, int, int]] = {}

    def left(text: int) -> int:
        return rests[text][2] if text in rests else int(lengths[text]) if following[text] < end[text] else 0

    def take(text: int, room: int) -> tuple[int, int, int]:
        if text in rests:
            place, start, length = rests.pop(text)
        else:
            place, start, length = int(members[following[text]]), 0, int(lengths[text])
            following[text] += 1
        if length > room:
            rests[text] = place, start + room, length - room
        return place, start, min(length, room)

    sequence, most_seeds = 0, SEEDS
    while True:
        unused = following < end
        unused[list(rests)] = True
        unused = np.flatnonzero(unused)
        if not len(unused):
            return
        seeds = unused[:most_seeds]
        most = LISTED // len(seeds)
        owner, near, _ = search(seeds, unused, most)
        bounds = np.searchsorted(owner, np.arange(len(seeds) + 1))
        pieces, served = [], 0
        for i, seed in enumerate(seeds.tolist()):
            listed = near[bounds[i] : bounds[i + 1]].tolist()
            begin = 0
            while left(seed):
                while begin < len(listed) and not left(listed[begin]):
                    begin += 1
                room, chosen, at = window - left(seed), [], begin
                while room > 0 and at < len(listed):
                    if length := left(listed[at]):
                        chosen.append(listed[at])
                        room -= length
                    at += 1
                if room > 0 and len(listed) == most:
                    break
                laid, room = [], window
                for text in [seed, *chosen]:
                    laid.append(take(text, room))
                    room -= laid[-1][2]
                pieces += _cut(laid, window, sequence)
                sequence = pieces[-1][3] + 1
            served += not left(seed)
        most_seeds = min(SEEDS, 2 * len(seeds)) if 4 * served > len(seeds) else max(1, len(seeds) // 2)
        yield pieces


def pack_shard(
    documents: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int
) -> list[tuple[int, int, int, int, int]]:
    """Lay documents held in memory into sequences: (document, start, length, sequence, offset) of each piece.

    What is left of each document after its full windows becomes a seed or a
    neighbour; the nearest neighbours follow a seed, and the last is cut where the
    window ends, its rest staying unused. What remains in the end is laid into
    sequences whose lengths are powers of two, so nothing is padded.
    """
    starts = [len(d) // window * window for d in documents]
    tails = [d[s:] for d, s in zip(documents, starts)]
    known: dict[bytes, int] = {}
    texts = np.array([known.setdefault(d.tobytes(), len(known)) for d in documents], int)

    def search(seeds: np.ndarray, unused: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        asking = _Seeds(_terms([tails[i] for i in seeds], idf, mean_length), seeds, idf, most)
        blocks = (unused[at : at + BLOCK] for at in range(0, len(unused), BLOCK))
        return asking.nearest((block, _terms([tails[i] for i in block], idf, mean_length)) for block in blocks)

    rounds = _fill_windows(texts, np.array([len(t) for t in tails]), window, search)
    pieces = [(d, starts[d] + at, n, sequence, offset) for found in rounds for d, at, n, sequence, offset in found]
    sequence = max((p[3] for p in pieces), default=-1) + 1
    whole = [(d, at) for d, start in enumerate(starts) for at in range(0, start, window)]
    return pieces + [(d, at, window, sequence + i, 0) for i, (d, at) in enumerate(whole)]


def _later_copies(texts: DataFrame) -> DataFrame:
    """``copy``: the row of each document whose text occurs in an earlier row."""
    copies = texts.select("row", F.xxhash64("ids").alias("text"))
    firsts = copies.groupBy("text").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    return copies.join(firsts, "text").where("row > first").select(F.col("row").alias("copy"))


def _mixed_pieces(tails: DataFrame, idf: np.ndarray, mean_length: float, window: int, shard: int) -> DataFrame:
    """Pieces of the ends of documents, laid into sequences shard by shard.

    ``tails`` has ``row, place, doc_id, doc_tokens``, ``first`` (ids before the end)
    and the end's ``ids``. A task holds one shard at a time.
    """

    def lay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = _MIXED + (TaskContext.get().partitionId() << 40)

        def packed(rows: pd.DataFrame) -> pd.DataFrame:
            documents = [np.frombuffer(ids, "<u4") for ids in rows["ids"]]
            pieces = np.array(pack_shard(documents, idf, mean_length, window), "i8").reshape(-1, 5)
            document, at, length, own, offset = pieces.T
            of = rows.iloc[document]
            return pd.DataFrame({
                "doc_id": of["doc_id"].array, "start": of["first"].to_numpy() + at, "length": length,
                "ids": [documents[d][a : a + n].tobytes() for d, a, n, _, _ in pieces.tolist()],
                "doc_tokens": of["doc_tokens"].array, "sequence_id": sequence + own, "offset": offset,
            })

        waiting = []
        for rows in batches:
            waiting.append(rows)
            if sum(map(len, waiting)) < shard:
                continue
            rows = pd.concat(waiting)
            whole = len(rows) // shard * shard
            for at in range(0, whole, shard):
                out = packed(rows.iloc[at : at + shard])
                sequence = int(out["sequence_id"].max()) + 1
                yield out
            waiting = [rows.iloc[whole:]]
        if sum(map(len, waiting)):
            yield packed(pd.concat(waiting))

    kind = tails.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    in_order = tails.repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    return in_order.drop("place", "row").mapInPandas(lay, columns)


def pack(docs: DataFrame, ranks_path: str | None = None, window: int = 1024, end_id: int = 0, shard: int = SHARD) -> DataFrame:
    """Pack whole documents into sequences of at most ``window`` tokens.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty, and each
    document ends with ``end_id``. Repeated rows are packed each, in different
    sequences. ``ranks_path`` names the vocabulary's file of ranks; by default it
    is ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.

    Long documents fill windows of their own first. Every other window takes the
    nearest unused neighbours of its seed among the ``shard`` documents that share
    most of their topics with it, so the work grows in proportion to the documents.

    Returns one row per piece: ``doc_id``; ``start`` and ``length`` in the
    document's ids; ``ids``, packed as little-endian unsigned 32-bit integers;
    ``doc_tokens``; ``sequence_id`` and ``offset`` in that sequence. An empty
    table gives no rows.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = stored(tokenize(docs, ranks_path, end_id), "tokens")
    idf, mean_length = _statistics(tokens)
    size = F.floor(F.octet_length("ids") / 4)
    texts = tokens.where("ids IS NOT NULL").select("row", "doc_id", "ids", "place", size.alias("doc_tokens"))
    n_whole = F.floor(F.col("doc_tokens") / window)

    def ids(start: Column, length: Column) -> Column:
        return F.substr("ids", (4 * start + 1).cast("int"), (4 * length).cast("int")).alias("ids")

    start, whole = F.col("start"), F.lit(window).cast("long")
    full = texts.where(n_whole > 0).withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), (n_whole - 1) * window, F.lit(window).cast("long"))))
    alone = full.select(
        "doc_id", "start", whole.alias("length"), ids(start, whole), "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
    first = n_whole * window
    tails = texts.where(F.col("doc_tokens") > first).select("row", "place", "doc_id", "doc_tokens", first.alias("first"), ids(first, F.col("doc_tokens") - first))
    # Copies are few, so Spark can send them to the texts instead of dealing these twice.
    copies = stored(_later_copies(texts), "later-copies")
    anywhere = F.pmod(F.xxhash64("row"), F.lit(TOPICS**NEAREST))
    placed = tails.join(copies, F.col("row") == F.col("copy"), "left").withColumn("place", F.when(F.col("copy").isNull(), F.col("place")).otherwise(anywhere)).drop("copy")
    return alone.unionByName(_mixed_pieces(placed, idf, mean_length, window, shard))
