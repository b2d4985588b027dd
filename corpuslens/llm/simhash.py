"""Near duplicates by SimHash fingerprints, searched with pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.components import components
from corpuslens.llm.staging import stored

SEED = 42
_BLOCK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The signed 64-bit SimHash of a UTF-8 text.

    ASCII letters are lowered, words are runs of anything but ASCII white space,
    and every run of ``shingle_words`` words counts, repeats included; a text
    with fewer words is one shingle and a text without words gives 0. A bit is
    set when it is set in more than half of the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else iter([words])
    hashed = (xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles)
    left = total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, "i8")
    while left:  # in blocks, so that a very long text needs little memory
        block = np.fromiter(hashed, "<u8", min(left, _BLOCK))
        ones += np.unpackbits(block.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
        left -= len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """Column form of ``text_fingerprint``; null texts count as empty."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """Offset and width of ``max_bits + 1`` segments, at least 3, that cover the 64 bits."""
    n = max(max_bits + 1, 3)
    ends = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def near_pairs(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row per fingerprint: ``print`` (long) and ``id``. Returns
    ``id`` and ``other_id``, each pair once.

    The bits form a ring of segments, one more than ``max_bits`` or three. If two fingerprints differ
    in at most ``max_bits`` bits, then from some segment on, every chain of
    consecutive segments stays within its share of the budget: no difference in
    the first, at most one in the first two, and so on. So a pair is looked up
    by the first segment as it is and the second with at most one changed bit,
    the longer chains are checked next, and the whole distance last. A pair is
    reported only at the first segment from which its chains hold, hence once.
    """
    if max_bits < 1:
        return prints.select("id", F.col("id").alias("other_id")).limit(0)
    parts = _segments(max_bits)
    n = len(parts)

    def bits(value: Column, i: int) -> Column:
        offset, width = parts[i % n]
        return F.shiftrightunsigned(value, offset).bitwiseAND(F.lit((1 << width) - 1).cast("long"))

    def key(i: int) -> Column:
        second = parts[(i + 1) % n][1]
        chain = F.shiftleft(bits(F.col("print"), i), second).bitwiseOR(bits(F.col("print"), i + 1))
        return chain.bitwiseOR(F.lit(i << 56).cast("long"))

    exact = [key(i) for i in range(n)]
    changed = [
        exact[i].bitwiseXOR(F.lit(1 << b).cast("long")) for i in range(n) for b in range(parts[(i + 1) % n][1])
    ]
    index = prints.select(F.explode(F.array(*exact)).alias("chain"), "print", "id")
    probes = prints.select(
        F.explode(F.array(*exact, *changed)).alias("chain"), F.col("print").alias("other"), F.col("id").alias("other_id")
    )
    # Spark judges the probes by the size of ``prints``, some 70 times too small, and would broadcast them.
    found = index.join(probes.hint("merge"), "chain").where("print < other")

    apart = F.col("print").bitwiseXOR(F.col("other"))
    first = F.lit(None).cast("int")
    for i in reversed(range(n)):
        within, total = F.lit(True), F.lit(0)
        for length in range(1, n + 1):
            total = total + F.bit_count(bits(apart, i + length - 1))
            within = within & (total <= length * max_bits // n)
        first = F.when(within, F.lit(i)).otherwise(first)
    start = F.shiftrightunsigned("chain", 56).cast("int")
    return found.where((F.bit_count(apart) <= max_bits) & (start == first)).select("id", "other_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``print`` (long) and ``component_id``, the smallest ``doc_id``
    of the group, one row per input row. Null and empty texts share fingerprint
    0 and so form one group. A row without ``doc_id`` gets the group of its
    fingerprint, or null if no row with an id has it.

    Equal fingerprints are merged before the search, so a large group of copies
    costs one lookup, and only links between different fingerprints are made.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("print")), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    known = distinct.where("id IS NOT NULL")
    groups = components(near_pairs(known, max_bits), "fingerprint-links")
    labelled = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(stored(labelled, "fingerprint-groups"), "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    All columns stay. Rows without an id stay. Of several rows with the kept id in
    a group, the one whose text has the smallest hash stays.

    The documents are joined to the ids to leave out, which are fewer than those
    to keep. Ids with several rows are left out too and looked at row by row.
    """
    groups = near_duplicates(docs, shingle_words, max_bits).where("doc_id IS NOT NULL")
    kept = F.col("doc_id") == F.col("component_id")
    by_id = stored(groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(kept).alias("kept")), "duplicate-ids")
    out = stored(by_id.where("n > 1 OR NOT kept").select(F.col("doc_id").alias("_out")), "left-out-ids")
    once = docs.join(out, docs["doc_id"] == out["_out"], "left_anti")

    repeated = by_id.where("n > 1 AND kept").select("doc_id")
    prints = stored(groups.where(kept).join(repeated, "doc_id").select(F.col("doc_id").alias("_id"), F.col("print").alias("_print")).distinct(), "repeated-ids")
    rows = docs.join(prints, docs["doc_id"] == prints["_id"]).select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), "_print")
    same = rows.withColumn("_own", fingerprint(F.col("_row.text"), shingle_words)).where("_own = _print")
    one = same.groupBy(F.col("_row.doc_id").alias("_id")).agg(F.min_by("_row", F.xxhash64("_row.text")).alias("_row"))
    return once.unionByName(one.select("_row.*"))
