"""Phrases of any length that recur across the papers of a domain.

A phrase can only be frequent if all its parts are. The search therefore goes on
from the frequent phrases of one length to phrases of up to twice that length, and
looks only where frequent phrases follow each other without a gap. It ends after
few passes even if papers share whole paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.lexicons import Lexicons
from corpuslens.operators.terms import _tokens
from corpuslens.session import staged
from corpuslens.sources.tables import domain_prefix_rows

#: A phrase is known by its length and two hashes, 96 bits together.
KEY = ["words", "h1", "h2"]


def _phrase_key(words: Column, tokens: Column) -> list[Column]:
    return [words.cast("int").alias("words"), F.xxhash64(tokens).alias("h1"), F.hash(tokens).alias("h2")]


def _occurrences(texts: DataFrame, known: int) -> DataFrame:
    """Every phrase of ``known + 1`` to ``2 * known`` words inside the ``runs`` of each text.

    A run lists the first and last start of phrases of ``known`` words that are
    frequent and start at consecutive words.
    """

    def from_start(run: Column, start: Column) -> Column:
        longest = F.least(F.lit(2 * known), known + run["last"] - start)
        return F.transform(F.sequence(F.lit(known + 1), longest), lambda n: F.struct(
            start.alias("start"), *_phrase_key(n, F.slice("tokens", start, n))))

    def from_run(run: Column) -> Column:
        return F.flatten(F.transform(F.sequence(run["first"], run["last"] - 1), lambda start: from_start(run, start)))

    return texts.select("text", "id", F.explode(F.flatten(F.transform("runs", from_run))).alias("o")).select("text", "id", "o.*")


def frequent_phrases(papers: DataFrame, lex: Lexicons, domain: str = "hep-ex", token_column: str = "cleaned_summary",
                     min_papers: int = 5) -> DataFrame:
    """``phrase``, ``words`` and ``papers``: phrases of two or more words that at least ``min_papers`` papers have.

    A phrase is a run of adjacent words of a cleaned text, so it bridges removed stop
    words. It is left out if a longer phrase that contains it has as many papers.
    Repeated rows and repeats inside a text change nothing.
    """
    rows = _tokens(domain_prefix_rows(papers, domain), token_column, lex).where(F.size("tokens") > 1)
    texts = staged(rows.select("id", "tokens").distinct().withColumn("text", F.monotonically_increasing_id()), "phrase-texts")
    searched = texts.withColumn("runs", F.array(F.struct(F.lit(1).alias("first"), F.size("tokens").alias("last"))))
    known, levels = 1, []
    while True:
        places = _occurrences(searched, known)
        counts = places.groupBy(*KEY).agg(F.count_distinct("id").alias("papers")).where(F.col("papers") >= min_papers)
        level = staged(places.join(counts, KEY).select("text", "start", *KEY, "papers"), "phrases")
        levels.append(level)
        known *= 2
        consecutive = F.col("start") - F.row_number().over(Window.partitionBy("text").orderBy("start"))
        runs = (
            level.where(F.col("words") == known).select("text", "start", consecutive.alias("run"))
            .groupBy("text", "run").agg(F.min("start").alias("first"), F.max("start").alias("last"))
            .where(F.col("last") > F.col("first"))
            .groupBy("text").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
        )
        searched = staged(texts.join(runs, "text"), "phrase-runs")
        if searched.isEmpty():
            break

    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    one_place = found.groupBy(*KEY, "papers").agg(F.min(F.struct("text", "start")).alias("at"))
    phrases = one_place.select("*", "at.*").join(texts.select("text", "tokens"), "text").select(
        *KEY, "papers", F.slice("tokens", F.col("start"), F.col("words")).alias("phrase"))
    shorter = F.col("words") - 1
    parts = phrases.where(shorter > 1).select("papers", F.explode(F.array(*(
        F.struct(*_phrase_key(shorter, F.slice("phrase", F.lit(first), shorter))) for first in (1, 2)))).alias("p"))
    whole = phrases.join(parts.select("papers", "p.*"), [*KEY, "papers"], "left_anti")
    return whole.select(F.array_join("phrase", " ").alias("phrase"), "words", "papers")
