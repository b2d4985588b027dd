"""Find license notices in texts by diagonal voting over word k-grams.

The k-grams of a text that also occur in a template are joined to the positions
where the template has them. Text position minus template position is the
diagonal of such a hit: a copied notice puts all of its hits on one diagonal, or
on neighbouring ones where a word was added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.llm.staging import stored

#: Words of the longest k-grams; shorter phrases are one k-gram.
K = 3
#: Words by which diagonals of one notice may differ.
BAND = 3
#: Share of a template's words that a span must hold.
LEAST_COVERED = 0.8

#: Phrases that mark a license wherever they stand in full.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Common notices. A notice is found even when a few of its words differ.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
    "creative commons attribution 4 0 international license": "cc-by-4.0",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
}

# Words are runs of digits, lower-case letters and anything outside ASCII.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


class _Grams:
    """Codes of k-grams over the words of some templates; equal codes mean equal words."""

    def __init__(self, texts: list[str]):
        self.ids = {w: i for i, w in enumerate(sorted({w.encode() for t in texts for w in t.split()}), 1)}
        # For each k, which words occur in templates that are matched by k-grams of that length.
        self.used: dict[int, np.ndarray] = {}
        for text in texts:
            words = text.encode().split()
            used = self.used.setdefault(min(K, len(words)), np.zeros(len(self.ids) + 1, bool))
            used[[self.ids[w] for w in words]] = True

    def encode(self, words: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and codes of the k-grams that consist of template words."""
        if len(words) < k:
            return np.zeros(0, "i8"), np.zeros(0, "i8")
        known = np.fromiter((self.ids.get(w, 0) for w in words), "i8", len(words))
        usable = np.flatnonzero(np.logical_and.reduce([self.used[k][known[i : len(known) - k + 1 + i]] for i in range(k)]))
        codes = np.zeros(len(usable), "i8")
        for i in range(k):
            codes = codes * (len(self.ids) + 1) + known[usable + i]
        return usable, codes


def _read(docs: DataFrame, grams: _Grams) -> DataFrame:
    """``doc_id, doc_key, n_words, at, gram``: one row per document with its k-grams."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = TaskContext.get().partitionId() << 40
        for rows in batches:
            counts, at, codes = [], [], []
            for text in rows["text"]:
                words = (text or b"").translate(_WORD_BYTES).split()
                found = [grams.encode(words, k) for k in grams.used]
                counts.append(len(words))
                at.append(np.concatenate([f[0] for f in found]))
                codes.append(np.concatenate([f[1] for f in found]))
            keys = key + np.arange(len(rows))
            key += len(rows)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "doc_key": keys, "n_words": counts, "at": at, "gram": codes})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        read, f"doc_id {kind}, doc_key long, n_words long, at array<long>, gram array<long>"
    )


def _template_positions(docs: DataFrame, templates: list[tuple[str, str, bool]], grams: _Grams) -> DataFrame:
    rows = []
    for number, (text, label, exact) in enumerate(templates):
        words = text.encode().split()
        k = min(K, len(words))
        at, codes = grams.encode(words, k)
        rows += [(int(c), number, label, exact, len(words), k, int(a)) for a, c in zip(at, codes)]
    columns = "gram long, template int, label string, exact boolean, length int, k int, template_at long"
    return docs.sparkSession.createDataFrame(rows, columns)


def _spans(read: DataFrame, templates: DataFrame) -> DataFrame:
    """Verified spans: ``doc_key, label, exact, first_word, last_word, covered``."""
    hits = (
        read.select("doc_key", F.explode(F.arrays_zip("at", "gram")).alias("hit"))
        .select("doc_key", "hit.at", "hit.gram")
        .join(F.broadcast(templates), "gram")
        .withColumn("diagonal", F.col("at") - F.col("template_at"))
    )
    notice = ["doc_key", "template", "label", "exact", "length", "k"]
    diagonals = hits.groupBy(*notice, "diagonal").agg(
        F.collect_set("template_at").alias("seen"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    in_order = Window.partitionBy("doc_key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order)
    alone = F.col("exact") | (F.size("seen") == F.col("length") - F.col("k") + 1)
    begins = F.coalesce((apart > BAND) | alone | F.lag(alone).over(in_order), F.lit(True))
    merged = (
        diagonals.withColumn("begins", begins.cast("int"))
        .withColumn("band", F.sum("begins").over(in_order))
        .groupBy(*notice, "band")
        .agg(F.flatten(F.collect_list("seen")).alias("seen"), F.min("first").alias("first_word"), F.max("last").alias("last"))
    )
    words = F.flatten(F.transform("seen", lambda at: F.sequence(at, at + F.col("k") - 1)))
    covered = F.size(F.array_distinct(words)) / F.col("length")
    last_word = F.col("last") + F.col("k") - 1
    fits = F.when(F.col("exact"), covered == 1).otherwise(
        (covered >= LEAST_COVERED) & (last_word - F.col("first_word") < F.col("length") + BAND)
    )
    spans = merged.where(fits).select(
        "doc_key", "label", "exact", "first_word", last_word.alias("last_word"), covered.alias("covered")
    )
    # Notices that differ in a word or two all match there; the one with most words in common is meant.
    nearby = Window.partitionBy("doc_key", "exact").orderBy("first_word").rangeBetween(-BAND, BAND)
    return spans.withColumn("best", F.max("covered").over(nearby)).where("exact OR covered = best").drop("best")


def license_notices(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Find phrases and notices in the whole texts of ``docs`` (``doc_id`` and ``text``).

    ``phrases`` and ``notices`` map lower-case words to a label. A phrase is found
    wherever its words stand consecutively; a notice also where a few words differ.

    Returns one row per input row: ``doc_id``; ``n_words``; ``spans``, an array of
    ``first_word, last_word, label, exact, covered`` in text order, with words
    counted from 0, ``exact`` true for phrases and ``covered`` the share of the
    template's words found. A null text is empty; documents without a notice have
    no spans.
    """
    templates = [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for t, label in notices.items()]
    grams = _Grams([t for t, _, _ in templates])
    read = stored(_read(docs, grams), "license-grams")
    spans = _spans(read, _template_positions(docs, templates, grams))
    span = F.struct("first_word", "last_word", "label", "exact", "covered")
    found = spans.groupBy("doc_key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return read.join(found, "doc_key", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")
    )
