"""Near duplicates by MinHash: banded candidates, Bayesian pruning, exact verification.

Documents whose signatures agree in a whole band become candidates. Their
signatures are then compared batch by batch, and a pair is given up as soon as
it is all but sure to be less alike than asked. What survives is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.components import components
from corpuslens.llm.staging import stored

#: Bands and hashes per band. A pair that is 80% alike shares none of them once in 200,000 times.
BANDS, BAND_HASHES = 40, 6
#: Hashes that are compared at once, and the chance of giving up a pair that is alike enough.
BATCH, MISS = 40, 1e-6
_KNOWN_WORDS = 1 << 17
_BLOCK = 1 << 10
#: Documents that a task holds the results of at once.
_DOCUMENTS = 512
#: Shingles of the documents that are compared as one block; each document counts as some more.
_BLOCK_SHINGLES, _PER_DOCUMENT = 1 << 18, 64


class _WordHashes(dict):
    """Hashes of words seen so far; emptied when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _odd_numbers(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, count, "u8") * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: bytes | None, shingle_words: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text.

    ASCII letters are lowered and words are runs of anything but ASCII white
    space. A text with fewer words than a shingle is one shingle; without words
    there is none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, "u8")
    hashes = np.fromiter(map(known.__getitem__, words), "u8", len(words))
    size = min(shingle_words, len(words))
    mixed = np.zeros(len(words) - size + 1, "u8")
    for i, factor in enumerate(_odd_numbers(size, 1)):
        mixed += hashes[i : i + len(mixed)] * factor
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * np.uint64(0x9E3779B97F4A7C15))  # 2^64 over the golden ratio spreads the bits


def signature(shingles: np.ndarray, size: int = BANDS * BAND_HASHES) -> np.ndarray:
    """The smallest value of each of ``size`` hash functions over the shingles."""
    factors, least = _odd_numbers(size, 2)[:, None], np.full(size, 0xFFFFFFFF, "u4")
    for at in range(0, len(shingles), _BLOCK):  # in blocks, so that a very long text needs little memory
        hashed = (factors * shingles[at : at + _BLOCK]) >> np.uint64(32)
        least = np.minimum(least, hashed.min(1).astype("u4"))
    return least


def shingle_sets(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Each document's set of shingles, signature and band keys.

    Returns ``row`` (a number of its own for each row), ``doc_id``, ``n_shingles``,
    ``digest`` (equal for equal sets), ``shingles`` (their hashes), ``signature``
    (the last 16 bits of each value) and ``bands``. Documents without words have none of the last four.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, row = _WordHashes(), TaskContext.get().partitionId() << 40
        for rows in (batch.iloc[at : at + _DOCUMENTS] for batch in batches for at in range(0, len(batch), _DOCUMENTS)):
            out = []
            for text in rows["text"]:
                shingles = shingle_hashes(text, shingle_words, known)
                if len(shingles):
                    least = signature(shingles)
                    bands = [xxhash.xxh3_64_intdigest(b, i) - (1 << 63) for i, b in enumerate(least.reshape(BANDS, -1))]
                    out.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), shingles.view("i8"), least.astype("u2").tobytes(), bands))
                else:
                    out.append((0, None, None, None, None))
            found = pd.DataFrame(out, columns=["n_shingles", "digest", "shingles", "signature", "bands"])
            yield found.assign(row=np.arange(row, row + len(rows)), doc_id=rows["doc_id"].array)
            row += len(rows)

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"n_shingles long, digest binary, shingles array<long>, signature binary, bands array<long>, row long, doc_id {kind}"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(read, columns)


@lru_cache
def least_matches(compared: int, percent: int, miss: float = MISS) -> int:
    """The fewest equal hashes among ``compared`` with which a pair stays a candidate.

    With all similarities equally likely beforehand, the chance that a pair with m
    equal hashes reaches the threshold t is that of at most m successes in
    ``compared + 1`` trials of probability t. Below ``miss`` the pair is given up.
    """
    t, chance = Fraction(percent, 100), Fraction(0)
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if chance >= miss:
            return m
    return compared + 1


def _stay(own: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Positions of the pairs of signatures that may be alike enough, compared batch by batch."""
    left, equal = np.arange(len(other)), np.zeros(len(other), int)
    for at in range(0, other.shape[1], BATCH):
        ours = own[:, at : at + BATCH] if len(own) == 1 else own[left, at : at + BATCH]
        equal = equal + (ours == other[left, at : at + BATCH]).sum(1)
        stay = equal >= least_matches(min(at + BATCH, other.shape[1]), percent)
        left, equal = left[stay], equal[stay]
    return left


def _asked(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of ``rows``. These are stored, so that Spark only moves ``sets`` when they are many."""
    return sets.join(stored(rows.distinct(), "asked-rows"), "row", "left_semi")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("low").alias("row")).union(pairs.select("high"))


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes and signatures allow the asked similarity."""
    asked = _asked(_ends(pairs), sets)
    sides = [
        asked.select(F.col("row").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("signature").alias(f"signature_{side}"))
        for side in ("low", "high")
    ]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            own, other = (np.frombuffer(b"".join(rows[f"signature_{s}"]), "u2").reshape(len(rows), -1) for s in ("low", "high"))
            yield rows.iloc[_stay(own, other, percent)][["low", "high"]]

    both = pairs.join(sides[0], "low").join(sides[1], "high")
    sized = both.where(100 * F.least("n_low", "n_high") >= percent * F.greatest("n_low", "n_high"))
    return sized.select("low", "high", "signature_low", "signature_high").mapInPandas(compare, "low long, high long")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    pairs = stored(_promising(pairs, sets, percent), "promising-pairs")
    needed = _asked(_ends(pairs), sets.select("row", "shingles"))

    own, other = (needed.select(F.col("row").alias(side), F.col("shingles").alias(name)) for side, name in (("low", "own"), ("high", "other")))
    both = pairs.join(own, "low").join(other, "high")
    shared = F.size(F.array_intersect("own", "other"))
    return both.where(100 * shared >= percent * (F.size("own") + F.size("other") - shared)).select("low", "high")


def _divided_bands(members: DataFrame) -> DataFrame:
    """Bands whose members are not all in one group: ``band``, the largest group ``main``, ``n`` members, ``outside`` of main."""
    groups = members.groupBy("band", "group").count()
    largest = F.max_by("group", F.struct("count", "group"))
    bands = groups.groupBy("band").agg(largest.alias("main"), F.sum("count").alias("n"), F.max("count").alias("inside"), F.count("*").alias("groups"))
    return bands.where("groups > 1").select("band", "main", "n", (F.col("n") - F.col("inside")).alias("outside"))


def _turn_pairs(members: DataFrame, divided: DataFrame, turn: int) -> DataFrame:
    """Each member outside its band's largest group with one member of that group, another one in each turn."""
    both = members.join(divided.select("band", "main"), "band")
    outside = both.where("group <> main").select("band", F.col("row").alias("own"))
    met = both.where("group = main").groupBy("band").agg(F.min_by("row", F.xxhash64("row", F.lit(turn))).alias("row"))
    return outside.join(met, "band").select(F.least("own", "row").alias("low"), F.greatest("own", "row").alias("high")).distinct()


def _blocks(members: DataFrame, divided: DataFrame, sets: DataFrame) -> DataFrame:
    """Documents dealt into blocks that must be compared: ``first`` and ``second`` block, ``row``, ``group``, ``block``.

    Documents of a large band go to the same few blocks. Two blocks meet if they hold
    members of one band that are in different groups, and only with the members of such bands.
    """
    both = members.join(divided.select("band", "main", "n"), "band")
    near = both.groupBy("row").agg(F.max_by("main", F.struct("n", "main")).alias("near"))
    near = stored(near.join(sets.select("row", "n_shingles"), "row"), "crowds")
    counts = near.groupBy("near").agg(F.ceil(F.sum(F.col("n_shingles") + _PER_DOCUMENT) / _BLOCK_SHINGLES).alias("blocks"))
    block = F.xxhash64("near", F.pmod(F.xxhash64("row"), "blocks"))
    entries = stored(both.join(near.join(counts, "near").select("row", block.alias("block")), "row"), "block-members")

    held = entries.groupBy("band", "block").agg(F.max(F.col("group") != F.col("main")).alias("outside"), F.count("*").alias("held"))
    one, two = held.where("outside").select("band", F.col("block").alias("own"), F.col("held").alias("n_own")), held.select("band", "block")
    met = one.join(two, "band").where("own <> block OR n_own > 1")
    met = met.select("band", F.least("own", "block").alias("first"), F.greatest("own", "block").alias("second")).distinct()
    sides = met.select("band", "first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    return sides.join(entries, ["band", "block"]).select("first", "second", "row", "group", "block").distinct()


def _block_links(members: DataFrame, divided: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between all documents that share a band but are in different groups: ``low`` and ``high``.

    Pairs of a crowded band are too many to be written as rows, each with its two sets.
    So sets are dealt out by blocks, and a task compares the documents of two blocks.
    The comparisons still grow with the members outside the largest group times all members.
    """
    dealt = stored(_blocks(members, divided, sets), "blocks")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sizes, groups, blocks, ids = (rows[c].to_numpy() for c in ("n_shingles", "group", "block", "row"))
        signatures = np.frombuffer(b"".join(rows["signature"]), "u2").reshape(len(rows), -1)
        known, codes = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True)
        starts, marked = np.cumsum(sizes) - sizes, np.zeros(len(known), bool)
        within, found = rows["first"].iat[0] == rows["second"].iat[0], []
        for i in range(len(rows) - 1):
            later = np.arange(i + 1, len(rows))
            alike = 100 * np.minimum(sizes[i], sizes[later]) >= percent * np.maximum(sizes[i], sizes[later])
            left = later[alike & (groups[later] != groups[i]) & (within | (blocks[later] != blocks[i]))]
            left = left[_stay(signatures[[i]], signatures[left], percent)]
            if len(left):
                own = codes[starts[i] : starts[i] + sizes[i]]
                marked[own] = True
                shared = np.array([np.count_nonzero(marked[codes[starts[j] : starts[j] + sizes[j]]]) for j in left])
                marked[own] = False
                left = left[100 * shared >= percent * (sizes[i] + sizes[left] - shared)]
                found.append(np.stack([np.minimum(ids[i], ids[left]), np.maximum(ids[i], ids[left])], 1))
        return pd.DataFrame(np.concatenate([np.zeros((0, 2), "i8"), *found]), columns=["low", "high"])

    full = dealt.join(_asked(dealt.select("row"), sets.select("row", "n_shingles", "signature", "shingles")), "row")
    return full.groupBy("first", "second").applyInPandas(compare, "low long, high long").distinct()


def _all_links(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all documents of ``shared`` (``band``, ``row``) which are linked directly or through others.

    A band of many near copies would give a pair for every two of them. So while
    the pairs outnumber the band entries several times, each document meets one
    member of its band's largest group, which soon joins most copies. Once
    that no longer helps, all that are still in different groups are compared, block by block.
    """
    entries, before, turn = shared.count(), float("inf"), 0
    members = shared.withColumn("group", F.col("row"))
    links = tried = None
    while True:
        # The first turn has compared both members of each band of two.
        divided = stored(_divided_bands(members).where(F.col("n") > (2 if turn else 1)), "divided-bands")
        rest = divided.agg(F.sum(F.col("outside") * F.col("n"))).first()[0] or 0
        if rest <= 4 * entries or rest > 0.75 * before:
            found = stored(_block_links(members, divided, sets, percent), "links")
            return links.unionByName(found) if links else found
        pairs = _turn_pairs(members, divided, turn)
        pairs = stored(pairs.join(tried, ["low", "high"], "left_anti") if tried else pairs, "band-pairs")
        found = stored(_links(pairs, sets, percent), "links")
        links = links.unionByName(found) if links else found
        tried = tried.unionByName(pairs) if tried else pairs
        groups = components(links, "joined-sets").select(F.col("node").alias("row"), "component")
        members = stored(shared.join(groups, "row", "left").select("band", "row", F.coalesce("component", "row").alias("group")), "grouped-bands")
        before, turn = rest, turn + 1


def near_duplicates(docs: DataFrame, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` of their distinct shingles.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that
    is reachable over links, one row per input row. Null and empty texts and those
    of white space alone have no shingles and no links. A row without ``doc_id`` gets
    the id of its group, or null if no row of the group has one. Equal sets are
    merged before the search, so copies cost one lookup.
    """
    sets = stored(shingle_sets(docs, shingle_words), "shingle-sets")
    firsts = stored(sets.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node")), "distinct-sets")
    distinct = sets.select("row", "bands").join(firsts.select(F.col("node").alias("row")), "row", "left_semi")
    bands = distinct.select("row", F.explode("bands").alias("band"))
    several = bands.groupBy("band").count().where("count > 1").select("band")
    shared = stored(bands.join(several, "band", "left_semi"), "shared-bands")

    groups = components(_all_links(shared, sets, percent), "near-duplicate-groups")
    nodes = firsts.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("group"))
    grouped = stored(
        sets.select("row", "doc_id", "n_shingles", "digest").join(nodes, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("group", "row").alias("group")),
        "grouped-documents",
    )
    least = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "group").select("doc_id", "n_shingles", "component_id")
