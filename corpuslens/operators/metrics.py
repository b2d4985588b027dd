"""Monthly metrics of a domain: paper counts, mean text lengths, mean authors.

Duplicate handling follows the served reports: a domain family (key prefix) may
hold a paper twice through cross-listing, so counts are of distinct ids and
means are over distinct (id, submission_date, measured value) triples. Long
texts and author lists are compared through SHA-256 fingerprints, so the
shuffle that removes duplicates moves 32-byte keys, not abstracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.columns import (
    list_fingerprint,
    list_length,
    month_key,
    space_word_count,
    text_fingerprint,
)
from corpuslens.functions.lexicons import Lexicons
from corpuslens.operators.enrich import TOKEN_SOURCES, with_tokens
from corpuslens.sources.tables import domain_exact_rows, domain_prefix_rows, with_domain_key

TEXT_COLUMNS = ("title", "summary")


def _check_text_column(column: str) -> None:
    if column not in TEXT_COLUMNS:
        raise ValueError(f"unknown text column {column!r}; expected one of {TEXT_COLUMNS}")


def distinct_papers(papers: DataFrame, domain: str, column: str = "summary") -> DataFrame:
    """Distinct (id, submission_date, value of column) among the domain rows; null equals null."""
    _check_text_column(column)
    rows = domain_prefix_rows(papers, domain)
    return rows.select("id", "submission_date", F.col(column).alias("value")).distinct()


def _distinct_text_lengths(rows: DataFrame, column: str, by: list[str]) -> DataFrame:
    """One row per distinct (by..., id, date, text) with the text's word count."""
    keyed = rows.select(
        *by, "id", "submission_date",
        text_fingerprint(column).alias("fp"),
        space_word_count(column).alias("words"),
    )
    return keyed.dropDuplicates([*by, "id", "submission_date", "fp"])


def _distinct_author_counts(rows: DataFrame, by: list[str]) -> DataFrame:
    keyed = rows.select(
        *by, "id", "submission_date",
        list_fingerprint("author").alias("fp"),
        list_length("author").alias("n_authors"),
    )
    return keyed.dropDuplicates([*by, "id", "submission_date", "fp"])


def papers_per_month(papers: DataFrame, domain: str = "hep-ex") -> DataFrame:
    """Distinct ids per month of a domain family; months without rows are absent."""
    rows = domain_prefix_rows(papers, domain)
    return (
        rows.groupBy(month_key("submission_date").alias("month"))
        .agg(F.count_distinct("id").alias("value"))
        .orderBy("month")
    )


def avg_words_per_month(papers: DataFrame, domain: str = "hep-ex", column: str = "summary") -> DataFrame:
    """Mean single-space word count of distinct (id, date, text) triples per month."""
    _check_text_column(column)
    rows = domain_prefix_rows(papers, domain)
    triples = _distinct_text_lengths(rows, column, [])
    return (
        triples.groupBy(month_key("submission_date").alias("month"))
        .agg(F.avg("words").alias("value"))
        .orderBy("month")
    )


def avg_authors_per_month(papers: DataFrame, domain: str = "hep-ex") -> DataFrame:
    """Mean number of authors of distinct (id, date, author list) triples per month."""
    rows = domain_prefix_rows(papers, domain)
    triples = _distinct_author_counts(rows, [])
    return (
        triples.groupBy(month_key("submission_date").alias("month"))
        .agg(F.avg("n_authors").cast("double").alias("value"))
        .orderBy("month")
    )


def column_measures_per_month(papers: DataFrame, domain: str = "hep-ex", value_column: str = "primary_category",
                              list_column: str = "categories", lex: Lexicons | None = None) -> DataFrame:
    """Distinct values of any column and mean length of any list column, per month of a domain family.

    Nulls aren't counted as values. Lengths are over distinct (id, date, list)
    triples; an empty list counts 0 and a null list is left out. ``list_column`` may be
    'cleaned_title' or 'cleaned_summary', which are computed with the stop words of
    ``lex`` unless the rows already have them.
    """
    rows = domain_prefix_rows(papers, domain).withColumn("month", month_key("submission_date"))
    if list_column in TOKEN_SOURCES and list_column not in papers.columns:
        if lex is None:
            raise ValueError(f"{list_column!r} needs a lexicon of stop words")
        rows = with_tokens(rows, list_column, lex)
    kinds = {f.name: f.dataType.typeName() for f in papers.schema.fields} | {list_column: dict(rows.dtypes).get(list_column, "")}
    if kinds.get(value_column, "array").startswith("array"):
        raise ValueError(f"{value_column!r} is no column of single values")
    if not kinds[list_column].startswith("array"):
        raise ValueError(f"{list_column!r} is no list column")
    values = rows.groupBy("month").agg(F.count_distinct(value_column).alias("distinct_values"))
    lists = rows.select("month", "id", "submission_date", list_fingerprint(list_column).alias("fp"),
                        list_length(list_column).alias("n")).distinct()
    lengths = lists.groupBy("month").agg(F.avg("n").cast("double").alias("avg_length"))
    return values.join(lengths, "month").select("month", "distinct_values", "avg_length").orderBy("month")


def avg_words_per_month_rows(papers: DataFrame, domain: str = "hep-ex", column: str = "summary") -> DataFrame:
    """Mean word count per month over every row of one exact domain slice, repeats counted."""
    _check_text_column(column)
    rows = domain_exact_rows(papers, domain)
    return (
        rows.groupBy(month_key("submission_date").alias("month"))
        .agg(F.avg(space_word_count(column)).alias("value"))
        .orderBy("month")
    )


def avg_authors_per_month_rows(papers: DataFrame, domain: str = "hep-ex") -> DataFrame:
    """Mean number of authors per month over every row of one exact domain slice."""
    rows = domain_exact_rows(papers, domain)
    return (
        rows.groupBy(month_key("submission_date").alias("month"))
        .agg(F.avg(list_length("author")).cast("double").alias("value"))
        .orderBy("month")
    )


def domain_monthly_overview(papers: DataFrame) -> DataFrame:
    """Per exact domain key and month: distinct papers, mean title and abstract words, mean authors.

    One scan and two shuffles serve all four measures. The first groups by
    (domain_key, month, id) and keeps, per measure, the set of distinct
    (date, fingerprint, value) triples of that paper, which is tiny (a paper's
    repeats and revisions). The second sums those per (domain_key, month). Each
    mean is therefore over distinct (id, date, value) triples, as in the
    single-measure queries, without a join between measures.
    """
    return monthly_measures(with_domain_key(papers), "domain_key")


def monthly_measures(rows: DataFrame, group: str) -> DataFrame:
    """(group, month, papers, avg_title_words, avg_summary_words, avg_authors) in two shuffles.

    ``group`` names the column that splits the rows (an exact domain key, a
    served domain family, ...); see :func:`domain_monthly_overview`.
    """
    rows = rows.select(
        F.col(group).alias("domain_key"), month_key("submission_date").alias("month"), "id",
        F.struct("submission_date", text_fingerprint("title").alias("fp"),
                 space_word_count("title").alias("v")).alias("title"),
        F.struct("submission_date", text_fingerprint("summary").alias("fp"),
                 space_word_count("summary").alias("v")).alias("summary"),
        F.struct("submission_date", list_fingerprint("author").alias("fp"),
                 list_length("author").alias("v")).alias("author"),
    )
    per_paper = rows.groupBy("domain_key", "month", "id").agg(
        *[F.collect_set(m).alias(m) for m in ("title", "summary", "author")]
    )

    def total(m: str):
        return F.aggregate(m, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["v"], F.lit(0)).cast("long"))

    def known(m: str):
        return F.size(F.filter(m, lambda x: x["v"].isNotNull()))

    sums = per_paper.select(
        "domain_key", "month", "id",
        *[x for m in ("title", "summary", "author") for x in (total(m).alias(f"{m}_sum"), known(m).alias(f"{m}_n"))],
    )

    def mean(m: str):
        return F.try_divide(F.sum(f"{m}_sum").cast("double"), F.sum(f"{m}_n").cast("double"))

    return (
        sums.groupBy("domain_key", "month")
        .agg(
            F.count("id").alias("papers"),
            mean("title").alias("avg_title_words"),
            mean("summary").alias("avg_summary_words"),
            mean("author").alias("avg_authors"),
        )
        .withColumnRenamed("domain_key", group)
        .orderBy(group, "month")
    )


def papers_per_month_approx(papers: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per exact domain key and month.

    The sketch is merged map-side, so no id is shuffled; the set of
    (domain_key, month) rows is exact.
    """
    rows = with_domain_key(papers)
    return (
        rows.groupBy("domain_key", month_key("submission_date").alias("month"))
        .agg(F.approx_count_distinct("id", rsd=relative_sd).cast("long").alias("papers"))
        .orderBy("domain_key", "month")
    )


def summary_length_quantiles(papers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of abstract word counts per exact domain key.

    Over distinct (id, submission_date, summary) triples with a non-null summary;
    n is exact. ``percentile_approx`` keeps a mergeable sketch per key, so a hot
    domain does not gather its rows in one task. With accuracy A the rank error
    is at most 1/A of n.
    """
    rows = with_domain_key(papers).where(F.col("summary").isNotNull())
    triples = _distinct_text_lengths(rows, "summary", ["domain_key"])
    q = F.percentile_approx("words", [0.5, 0.9, 0.99], accuracy)
    return (
        triples.groupBy("domain_key")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "domain_key", "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
        .orderBy("domain_key")
    )


def sentiment_by_month(scored: DataFrame) -> DataFrame:
    """Mean title and abstract sentiment per exact domain key and month over distinct papers.

    ``scored`` holds papers rows with ``sentiment_title`` and ``sentiment_summary``.
    Distinct rows are (domain_key, id, submission_date, title, summary), compared
    through fingerprints of the texts.
    """
    rows = with_domain_key(scored).select(
        "domain_key", "id", "submission_date",
        text_fingerprint("title").alias("fp_title"), text_fingerprint("summary").alias("fp_summary"),
        "sentiment_title", "sentiment_summary",
    )
    distinct_rows = rows.dropDuplicates(["domain_key", "id", "submission_date", "fp_title", "fp_summary"])
    return (
        distinct_rows.groupBy("domain_key", month_key("submission_date").alias("month"))
        .agg(
            F.count_distinct("id").alias("papers"),
            F.avg(F.col("sentiment_title").cast("double")).alias("mean_title"),
            F.avg(F.col("sentiment_summary").cast("double")).alias("mean_summary"),
        )
        .orderBy("domain_key", "month")
    )
