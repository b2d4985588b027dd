"""Word and word-pair counts: top lists, yearly trends, per-group rankings.

Paper counts ("in how many distinct papers does the term occur") remove repeats
inside a list with ``array_distinct`` before exploding, then count distinct ids
per term. Catalyst plans the distinct count as a partial aggregation on
(term, id) followed by a count per term, so a hot term is pre-aggregated
map-side and never gathers its raw rows in one task. Occurrence counts are
plain ``count(*)`` with map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.columns import bigrams, year_key
from corpuslens.functions.lexicons import Lexicons
from corpuslens.functions.ranking import top_k_per_group
from corpuslens.operators.enrich import cleaned, source_text_column
from corpuslens.sources.tables import domain_exact_rows, domain_prefix_rows, spread_for_cpu

TERM_KINDS = ("word", "bigram")


def _tokens(rows: DataFrame, token_column: str, lex: Lexicons, cleaner: str = "tokens") -> DataFrame:
    """Rows with their cleaned token list under ``tokens`` (computed unless already stored)."""
    if token_column in rows.columns:
        return rows.select("id", "submission_date", F.col(token_column).alias("tokens"))
    text = source_text_column(token_column)
    return spread_for_cpu(rows.select("id", "submission_date", text)).withColumn(
        "tokens", cleaned(text, lex, cleaner)
    )


def _terms_of(tokens_col: str, kind: str):
    if kind == "word":
        return F.col(tokens_col)
    if kind == "bigram":
        return bigrams(tokens_col)
    raise ValueError(f"unknown term kind {kind!r}; expected one of {TERM_KINDS}")


def _top(counts: DataFrame, term: str, top_n: int) -> DataFrame:
    """The top_n terms by count, ties broken by term ascending (code point order)."""
    if top_n is None or top_n < 1:
        return counts.limit(0)
    return counts.orderBy(F.desc("count"), F.asc(term)).limit(int(top_n))


def paper_counts(rows: DataFrame, lex: Lexicons, token_column: str, kind: str = "word") -> DataFrame:
    """(term, count): number of distinct ids whose list holds the term at least once."""
    df = _tokens(rows, token_column, lex)
    pairs = df.select("id", F.explode(F.array_distinct(_terms_of("tokens", kind))).alias(kind))
    return pairs.groupBy(kind).agg(F.count_distinct("id").alias("count"))


def occurrence_counts(rows: DataFrame, lex: Lexicons, token_column: str, kind: str = "word") -> DataFrame:
    """(term, count): total occurrences of the term over all lists, repeats included."""
    df = _tokens(rows, token_column, lex)
    return df.select(F.explode(_terms_of("tokens", kind)).alias(kind)).groupBy(kind).agg(F.count("*").alias("count"))


def top_terms(papers: DataFrame, lex: Lexicons, domain: str = "hep-ex", token_column: str = "cleaned_title",
              top_n: int = 20, kind: str = "word") -> DataFrame:
    """The top_n terms found in the most distinct papers of a domain family."""
    rows = domain_prefix_rows(papers, domain)
    return _top(paper_counts(rows, lex, token_column, kind), kind, top_n)


def top_words(papers: DataFrame, lex: Lexicons, domain: str = "hep-ex", token_column: str = "cleaned_title",
              top_n: int = 20) -> DataFrame:
    return top_terms(papers, lex, domain, token_column, top_n, "word")


def top_bigrams(papers: DataFrame, lex: Lexicons, domain: str = "hep-ex", token_column: str = "cleaned_title",
                top_n: int = 20) -> DataFrame:
    return top_terms(papers, lex, domain, token_column, top_n, "bigram")


def top_terms_occurrences(papers: DataFrame, lex: Lexicons, domain: str = "hep-ex",
                          token_column: str = "cleaned_title", top_n: int = 20, kind: str = "word") -> DataFrame:
    """The top_n terms by total occurrences in one exact domain slice, repeats counted."""
    rows = domain_exact_rows(papers, domain)
    return _top(occurrence_counts(rows, lex, token_column, kind), kind, top_n)


def term_trend(papers: DataFrame, lex: Lexicons, terms: Sequence[str], domain: str = "hep-ex",
               token_column: str = "cleaned_title", kind: str = "word") -> DataFrame:
    """(year, term, count): distinct papers per year of a domain family holding each chosen term.

    Matching is exact; the list is reduced to the chosen terms before it is
    exploded, so only matching pairs reach the shuffle. Years without the term
    are absent, and an empty term list gives no rows.
    """
    chosen = sorted({t for t in (terms or []) if t is not None})
    if not chosen:
        return papers.sparkSession.createDataFrame([], f"year string, {kind} string, count bigint")
    rows = domain_prefix_rows(papers, domain)
    df = _tokens(rows, token_column, lex)
    hits = F.array_intersect(_terms_of("tokens", kind), F.array(*[F.lit(t) for t in chosen]))
    pairs = df.select("id", year_key("submission_date").alias("year"), F.explode(hits).alias(kind))
    return (
        pairs.groupBy("year", kind).agg(F.count_distinct("id").alias("count"))
        .orderBy("year", kind)
    )


def term_trend_occurrences(papers: DataFrame, lex: Lexicons, terms: Sequence[str], domain: str = "hep-ex",
                           token_column: str = "cleaned_title", kind: str = "word") -> DataFrame:
    """(year, term, count): occurrences per year of each chosen term in one exact domain slice."""
    chosen = sorted({t for t in (terms or []) if t is not None})
    if not chosen:
        return papers.sparkSession.createDataFrame([], f"year string, {kind} string, count bigint")
    rows = domain_exact_rows(papers, domain)
    df = _tokens(rows, token_column, lex)
    hits = F.filter(_terms_of("tokens", kind), lambda t: t.isin(chosen))
    pairs = df.select(year_key("submission_date").alias("year"), F.explode(hits).alias(kind))
    return pairs.groupBy("year", kind).agg(F.count("*").alias("count")).orderBy("year", kind)


def top_words_by_domain_year(papers: DataFrame, lex: Lexicons, token_column: str = "cleaned_title",
                             top_n: int = 20) -> DataFrame:
    """Top top_n words by distinct papers for every exact domain key and year.

    Counts come from one aggregation over (domain_key, year, word). The ranking
    is a salted two-phase top-k over those counts, so a slice with a huge
    vocabulary is ranked by many tasks.
    """
    from corpuslens.sources.tables import with_domain_key

    text = source_text_column(token_column)
    rows = spread_for_cpu(
        with_domain_key(papers).select("domain_key", "id", year_key("submission_date").alias("year"), text)
    )
    tokens = cleaned(text, lex) if token_column not in papers.columns else F.col(token_column)
    pairs = rows.select(
        "domain_key", "year", "id", F.explode(F.array_distinct(tokens)).alias("word")
    )
    counts = pairs.groupBy("domain_key", "year", "word").agg(F.count_distinct("id").alias("count"))
    ranked = top_k_per_group(counts, ["domain_key", "year"], [F.desc("count"), F.asc("word")], int(top_n), "word")
    return ranked.select("domain_key", "year", "rank", "word", "count").orderBy("domain_key", "year", "rank")


def top_words_approx(papers: DataFrame, lex: Lexicons, domain: str = "cs", token_column: str = "cleaned_summary",
                     top_n: int = 20, probe: int = 4) -> DataFrame:
    """Top words by distinct papers for very large stores, shuffling only candidate (word, id) pairs.

    A threshold search that ends in exact counts:

    1. rows(w), the number of rows whose list holds w, is an upper bound of the
       paper count c(w) and needs no id shuffle (map-side combined count).
    2. Exact c(w) for the ``probe * top_n`` words with the most rows gives a lower
       bound L of the top_n-th largest paper count.
    3. Only words with rows(w) >= L can reach the top list; their (word, id)
       pairs alone are shuffled for the exact distinct count.

    The result therefore equals :func:`top_words`, and the final shuffle carries
    the pairs of the few words that can still win. Each step reads the texts
    again; no pairs are kept between steps.
    """
    spark = papers.sparkSession
    schema = "word string, count bigint"
    if top_n is None or top_n < 1:
        return spark.createDataFrame([], schema)
    lists = _tokens(domain_prefix_rows(papers, domain), token_column, lex).select("id", F.array_distinct("tokens").alias("words"))
    row_counts = lists.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("rows"))
    probed = [r["word"] for r in row_counts.orderBy(F.desc("rows"), F.asc("word")).limit(probe * top_n).collect()]
    if not probed:
        return spark.createDataFrame([], schema)
    hits = F.filter("words", lambda w: w.isin(probed))
    exact = lists.select("id", F.explode(hits).alias("word")).groupBy("word").agg(F.count_distinct("id").alias("count"))
    best = _top(exact, "word", top_n).collect()
    bound = best[-1]["count"] if len(best) == top_n else 0
    candidates = row_counts.where(F.col("rows") >= bound).select("word")
    pairs = lists.select("id", F.explode("words").alias("word")).join(candidates, "word", "left_semi")
    return _top(pairs.groupBy("word").agg(F.count_distinct("id").alias("count")), "word", top_n)


def latest_papers(papers: DataFrame, category: str = "hep-ex", n: int = 500) -> DataFrame:
    """The newest n distinct (id, submission_date) pairs listed in a category.

    Ordered by submission_date descending, then id ascending; ``rank`` is the
    position. The selection is a top-k (``TakeOrderedAndProject``), so each task
    keeps at most n candidates and only those reach the final merge.
    """
    pairs = papers.where(F.array_contains("categories", category)).select("id", "submission_date").distinct()
    top = pairs.orderBy(F.desc("submission_date"), F.asc("id")).limit(int(n))
    w = Window.orderBy(F.desc("submission_date"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "submission_date")
