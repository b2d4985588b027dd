"""Row-level enrichment of stored papers: token lists, lemmas, sentiment, lengths, periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions import text as tx
from corpuslens.functions.columns import list_length, month_key, space_word_count, year_key
from corpuslens.functions.lexicons import Lexicons
from corpuslens.sources.tables import spread_for_cpu

# Token columns and the raw text column each is made from.
TOKEN_SOURCES = {"cleaned_title": "title", "cleaned_summary": "summary"}
CLEANERS = ("tokens", "lemmas")


def source_text_column(token_column: str) -> str:
    """Raw text column behind a cleaned token column; unknown names are an error."""
    try:
        return TOKEN_SOURCES[token_column]
    except KeyError:
        raise ValueError(f"unknown token column {token_column!r}; expected one of {sorted(TOKEN_SOURCES)}") from None


def cleaned(text_col: str, lex: Lexicons, cleaner: str = "tokens"):
    """Token list of a raw text column with the chosen cleaner ('tokens' or 'lemmas')."""
    if cleaner == "tokens":
        return tx.clean_tokens(F.col(text_col), lex.stop_words)
    if cleaner == "lemmas":
        return tx.clean_lemmas(F.col(text_col), lex.stop_words, lex.lemmas, lex.exceptions)
    raise ValueError(f"unknown cleaner {cleaner!r}; expected one of {CLEANERS}")


def with_tokens(df: DataFrame, token_column: str, lex: Lexicons, cleaner: str = "tokens") -> DataFrame:
    """Add a cleaned token column computed from its raw text column, if not already present."""
    if token_column in df.columns:
        return df
    return spread_for_cpu(df).withColumn(token_column, cleaned(source_text_column(token_column), lex, cleaner))


def clean_tokens_table(papers: DataFrame, lex: Lexicons) -> DataFrame:
    """id, harvest_domain and the default-cleaner tokens of title and summary."""
    papers = spread_for_cpu(papers.select("id", "harvest_domain", "title", "summary"))
    return papers.select(
        "id", "harvest_domain",
        tx.clean_tokens(F.col("title"), lex.stop_words).alias("cleaned_title"),
        tx.clean_tokens(F.col("summary"), lex.stop_words).alias("cleaned_summary"),
    )


def word_tokens_table(papers: DataFrame) -> DataFrame:
    """id, harvest_domain and the letter-only word tokens of title and summary."""
    papers = spread_for_cpu(papers.select("id", "harvest_domain", "title", "summary"))
    return papers.select(
        "id", "harvest_domain",
        tx.word_tokens(F.col("title")).alias("title_words"),
        tx.word_tokens(F.col("summary")).alias("summary_words"),
    )


def remove_stopwords_table(papers: DataFrame, lex: Lexicons) -> DataFrame:
    """Word tokens of title and summary with stop words removed."""
    words = word_tokens_table(papers)
    return words.select(
        "id", "harvest_domain",
        tx.remove_words(F.col("title_words"), lex.stop_words).alias("title_words"),
        tx.remove_words(F.col("summary_words"), lex.stop_words).alias("summary_words"),
    )


def lemmatize_table(papers: DataFrame, lex: Lexicons) -> DataFrame:
    """Stop-word-free word tokens of title and summary mapped to noun lemmas."""
    words = remove_stopwords_table(papers, lex)
    lemmas = tx.with_lemmas(words, {"title_lemmas": "title_words", "summary_lemmas": "summary_words"},
                            lex.lemmas, lex.exceptions)
    return lemmas.select("id", "harvest_domain", "title_lemmas", "summary_lemmas")


def clean_lemmas_table(papers: DataFrame, lex: Lexicons) -> DataFrame:
    """id, harvest_domain and the lemmatizing-cleaner tokens of title and summary."""
    papers = spread_for_cpu(papers.select("id", "harvest_domain", "title", "summary"))
    out = tx.with_clean_lemmas(papers, {"cleaned_title": "title", "cleaned_summary": "summary"},
                               lex.stop_words, lex.lemmas, lex.exceptions)
    return out.select("id", "harvest_domain", "cleaned_title", "cleaned_summary")


def sentiment_table(papers: DataFrame, lex: Lexicons) -> DataFrame:
    """Polarity of each raw title and abstract."""
    rows = spread_for_cpu(papers.select("id", "harvest_domain", "title", "summary"))
    scored = tx.with_sentiment(rows, {"sentiment_title": "title", "sentiment_summary": "summary"}, lex.sentiment)
    return scored.select("id", "harvest_domain", "sentiment_title", "sentiment_summary")


def record_lengths(papers: DataFrame) -> DataFrame:
    """Word counts of raw title and abstract split on single spaces, and author counts."""
    return papers.select(
        "id", "harvest_domain", "submission_date",
        space_word_count("title").alias("title_words"),
        space_word_count("summary").alias("summary_words"),
        list_length("author").alias("n_authors"),
    )


def period_keys(papers: DataFrame) -> DataFrame:
    """Month ('yyyy-MM') and year ('yyyy') labels of each row's submission date."""
    return papers.select(
        "id", "harvest_domain", "submission_date",
        month_key("submission_date").alias("month"),
        year_key("submission_date").alias("year"),
    )


def explode_tokens(papers: DataFrame, lex: Lexicons, token_column: str = "cleaned_title") -> DataFrame:
    """One row per token of each row's cleaned list, with its 1-based position."""
    text = source_text_column(token_column) if token_column not in papers.columns else token_column
    df = with_tokens(papers.select("id", "harvest_domain", "submission_date", text), token_column, lex)
    return df.select(
        "id", "harvest_domain", "submission_date", F.posexplode(token_column).alias("pos", "word")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def explode_bigrams(papers: DataFrame, lex: Lexicons, token_column: str = "cleaned_title") -> DataFrame:
    """One row per adjacent token pair of each row's cleaned list, with the first element's position."""
    from corpuslens.functions.columns import bigrams

    text = source_text_column(token_column) if token_column not in papers.columns else token_column
    df = with_tokens(papers.select("id", "harvest_domain", "submission_date", text), token_column, lex)
    return df.select(
        "id", "harvest_domain", "submission_date", F.posexplode(bigrams(token_column)).alias("pos", "bigram")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def filter_terms(papers: DataFrame, lex: Lexicons, words: Sequence[str], token_column: str = "cleaned_title") -> DataFrame:
    """Per row, each distinct listed word found in its cleaned list and how often it occurs.

    Matching is exact and case-sensitive; the list is filtered to the chosen
    words before it is exploded, so rows without any chosen word emit nothing.
    """
    chosen = sorted({t for t in words if t is not None})
    schema = "id string, harvest_domain string, word string, occurrences int"
    if not chosen:
        return papers.sparkSession.createDataFrame([], schema)
    text = source_text_column(token_column) if token_column not in papers.columns else token_column
    df = with_tokens(papers.select("id", "harvest_domain", text), token_column, lex)
    hits = df.select("id", "harvest_domain", F.filter(token_column, lambda w: w.isin(chosen)).alias("hits"))
    counted = hits.where(F.size("hits") > 0).select(
        "id", "harvest_domain", "hits", F.explode(F.array_distinct("hits")).alias("word")
    )
    return counted.select(
        "id", "harvest_domain", "word",
        F.size(F.filter("hits", lambda h: h == F.col("word"))).cast("int").alias("occurrences"),
    )
