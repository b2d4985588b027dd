"""The ten named reports, their request validation and the batch serving of requests.

A report returns the numbers behind a chart (series, fitted line and band, top
terms with shares, term trends with coverage) as a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.columns import bigrams, month_start_day, year_key
from corpuslens.functions.lexicons import Lexicons
from corpuslens.functions.text import clean_tokens
from corpuslens.operators import metrics, terms, trend
from corpuslens.operators.enrich import TOKEN_SOURCES
from corpuslens.session import new_run_dir
from corpuslens.sources.tables import spread_for_cpu

# Domains the reports serve, matched exactly.
SERVED_DOMAINS = ("hep-ex", "cs", "astro-ph")

# Report names, matched exactly.
SERIES_REPORTS = ("papers_per_month", "avg_title_length", "avg_summary_length", "avg_authors")
TOP_REPORTS = ("top_words_title", "top_words_summary", "top_bigrams_title", "top_bigrams_summary")
TREND_REPORTS = ("word_trends", "bigram_trends")
REPORT_NAMES = SERIES_REPORTS + TOP_REPORTS + TREND_REPORTS

# Default terms of the trend reports.
DEFAULT_WORDS = ("collision", "decay", "search")
DEFAULT_BIGRAMS = ("higgs boson", "machine learning", "dark matter")
DEFAULT_TOP_N = 20
TREND_COLUMNS = ("cleaned_title", "cleaned_summary")
DEFAULT_TREND_COLUMN = {"word_trends": "cleaned_title", "bigram_trends": "cleaned_summary"}

TOP_REPORT_SPECS = {
    "top_words_title": ("word", "cleaned_title"),
    "top_words_summary": ("word", "cleaned_summary"),
    "top_bigrams_title": ("bigram", "cleaned_title"),
    "top_bigrams_summary": ("bigram", "cleaned_summary"),
}


def check_domain(domain: str) -> None:
    if domain not in SERVED_DOMAINS:
        raise ValueError(f"unknown domain {domain!r}; served domains are {SERVED_DOMAINS}")


def monthly_series(papers: DataFrame, name: str, domain: str) -> DataFrame:
    """(month, value) series behind one of the four series reports."""
    if name == "papers_per_month":
        return metrics.papers_per_month(papers, domain)
    if name == "avg_title_length":
        return metrics.avg_words_per_month(papers, domain, "title")
    if name == "avg_summary_length":
        return metrics.avg_words_per_month(papers, domain, "summary")
    if name == "avg_authors":
        return metrics.avg_authors_per_month(papers, domain)
    raise ValueError(f"unknown series {name!r}; expected one of {SERIES_REPORTS}")


def series_report(papers: DataFrame, name: str, domain: str) -> DataFrame:
    """Monthly series with fitted line and 95% band of the mean, plus the 100 grid points."""
    check_domain(domain)
    series = monthly_series(papers, name, domain).withColumn("x", month_start_day("month"))
    return trend.series_with_band(series, "month", "x", "value")


def top_report(papers: DataFrame, lex: Lexicons, name: str, domain: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top terms of a domain with their shares of the top-N total."""
    check_domain(domain)
    kind, column = TOP_REPORT_SPECS[name]
    top = terms.top_terms(papers, lex, domain, column, top_n, kind)
    return trend.term_share(top, kind)


def trend_report(papers: DataFrame, lex: Lexicons, name: str, domain: str, terms_: Sequence[str] | None = None,
                 column: str | None = None) -> DataFrame:
    """Yearly paper counts of chosen terms with which terms were found and their peaks."""
    check_domain(domain)
    if name not in TREND_REPORTS:
        raise ValueError(f"unknown trend report {name!r}")
    column = column or DEFAULT_TREND_COLUMN[name]
    if column not in TREND_COLUMNS:
        raise ValueError(f"unknown column {column!r}; expected one of {TREND_COLUMNS}")
    kind = "word" if name == "word_trends" else "bigram"
    if terms_ is None:
        terms_ = DEFAULT_WORDS if kind == "word" else DEFAULT_BIGRAMS
    rows = terms.term_trend(papers, lex, terms_, domain, column, kind)
    return trend.term_trend_report(rows, terms_, kind)


def report(papers: DataFrame, lex: Lexicons, name: str, domain: str, *, top_n: int | None = None,
           words: Sequence[str] | None = None, bigrams: Sequence[str] | None = None,
           column: str | None = None) -> DataFrame:
    """Run one named report for a served domain. Unknown names or domains are an error."""
    check_domain(domain)
    if name in SERIES_REPORTS:
        return series_report(papers, name, domain)
    if name in TOP_REPORTS:
        n = DEFAULT_TOP_N if top_n is None else top_n
        if n < 1:
            raise ValueError(f"top_n must be at least 1, got {n}")
        return top_report(papers, lex, name, domain, n)
    if name == "word_trends":
        return trend_report(papers, lex, name, domain, words, column)
    if name == "bigram_trends":
        return trend_report(papers, lex, name, domain, bigrams, column)
    raise ValueError(f"unknown report {name!r}; expected one of {REPORT_NAMES}")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check each report request and resolve its defaults.

    Checks run in order and the first failure names the error: unknown_domain,
    unknown_report, bad_column (trend reports only), bad_top_n (top reports
    only, top_n < 1). Valid rows get the column, top_n and terms they will use.
    """
    domain, rep, col, top_n = F.col("domain"), F.col("report"), F.col("text_column"), F.col("top_n")
    is_trend = rep.isin(list(TREND_REPORTS))
    is_top = rep.isin(list(TOP_REPORTS))
    error = (
        F.when(~F.coalesce(domain.isin(list(SERVED_DOMAINS)), F.lit(False)), F.lit("unknown_domain"))
        .when(~F.coalesce(rep.isin(list(REPORT_NAMES)), F.lit(False)), F.lit("unknown_report"))
        .when(is_trend & col.isNotNull() & ~col.isin(list(TREND_COLUMNS)), F.lit("bad_column"))
        .when(is_top & top_n.isNotNull() & (top_n < 1), F.lit("bad_top_n"))
    )
    checked = requests.withColumn("error", error)
    valid = F.col("error").isNull()
    default_terms = (
        F.when(rep == "word_trends", F.array(*[F.lit(w) for w in DEFAULT_WORDS]))
        .when(rep == "bigram_trends", F.array(*[F.lit(b) for b in DEFAULT_BIGRAMS]))
    )
    given_terms = F.when(rep == "word_trends", F.col("words")).when(rep == "bigram_trends", F.col("bigrams"))
    return checked.select(
        "request_id",
        valid.alias("valid"),
        "error",
        F.when(valid & is_trend, F.coalesce(col, F.when(rep == "word_trends", F.lit("cleaned_title"))
                                            .otherwise(F.lit("cleaned_summary")))).alias("column_used"),
        F.when(valid & is_top, F.coalesce(top_n, F.lit(DEFAULT_TOP_N))).cast("int").alias("top_n_used"),
        F.when(valid & is_trend, F.coalesce(given_terms, default_terms)).alias("terms_used"),
    ).orderBy("request_id")


# Serving many requests at once -------------------------------------------------------

SERVED_COLUMNS = (
    "request_id bigint, report string, domain string, kind string, i int, period string, term string, "
    "value double, x double, fitted double, lower double, upper double, percent double, rank int, label string, "
    "found boolean, peak bigint"
)


def _family_rows(papers: DataFrame) -> DataFrame:
    """Rows of the served domain families, tagged with the served domain they belong to."""
    from corpuslens.functions.columns import domain_key, domain_key_value

    key = domain_key("harvest_domain")
    family = F.lit(None).cast("string")
    for d in reversed(SERVED_DOMAINS):
        family = F.when(key.startswith(domain_key_value(d)), F.lit(d)).otherwise(family)
    return papers.withColumn("family", family).where(F.col("family").isNotNull())


def _served_series(rows: DataFrame) -> DataFrame:
    """(family, report, month, value) for the four series reports, with their duplicate rules.

    One pass computes all four monthly measures per family (see
    :func:`corpuslens.operators.metrics.monthly_measures`); they are then
    unpivoted into one row per report.
    """
    measures = metrics.monthly_measures(rows, "family")
    pairs = F.array(
        F.struct(F.lit("papers_per_month").alias("report"), F.col("papers").cast("double").alias("value")),
        F.struct(F.lit("avg_title_length").alias("report"), F.col("avg_title_words").alias("value")),
        F.struct(F.lit("avg_summary_length").alias("report"), F.col("avg_summary_words").alias("value")),
        F.struct(F.lit("avg_authors").alias("report"), F.col("avg_authors").alias("value")),
    )
    return measures.select("family", "month", F.explode(pairs).alias("m")).select(
        "family", "m.report", "month", "m.value")


def _term_counts(rows: DataFrame, lex: Lexicons, top_req: DataFrame, trend_req: DataFrame) -> DataFrame:
    """Distinct papers per (domain, column, kind, term): over all years, and per year for requested trend terms.

    ``yearly`` tells the two apart. Each text is cleaned and exploded once, and
    the counts are written to shared storage because several reports read them.
    """
    spark = rows.sparkSession
    place = ["domain", "column", "kind"]
    # At most domains x columns x kinds combinations: only those asked for are exploded.
    combos = {tuple(r) for r in top_req.select(*place).unionByName(trend_req.select(*place)).distinct().collect()}
    tokens = spread_for_cpu(rows.select("family", "id", "submission_date", "title", "summary")).select(
        F.col("family").alias("domain"), "id", year_key("submission_date").alias("year"),
        F.explode(F.array(*[
            F.struct(F.lit(column).alias("column"), clean_tokens(F.col(text), lex.stop_words).alias("tokens"))
            for column, text in TOKEN_SOURCES.items()
        ])).alias("t"),
    ).select("domain", "id", "year", "t.column", "t.tokens")
    lists = []
    for kind, listed in (("word", F.col("tokens")), ("bigram", bigrams("tokens"))):
        asked_here = F.lit(False)
        for domain, column, k in sorted(combos):
            if k == kind:
                asked_here = asked_here | ((F.col("domain") == domain) & (F.col("column") == column))
        lists.append(F.struct(F.lit(kind).alias("kind"), F.when(asked_here, F.array_distinct(listed)).alias("terms")))
    found = tokens.select("domain", "id", "year", "column", F.explode(F.array(*lists)).alias("k")).select(
        *place[:2], "k.kind", "id", "year", F.explode("k.terms").alias("term"))

    asked = trend_req.select(*place, "term").distinct().withColumn("asked", F.lit(True))
    overall = F.struct(F.lit(False).alias("yearly"), F.lit(None).cast("string").alias("year"))
    by_year = F.struct(F.lit(True).alias("yearly"), F.col("year").alias("year"))
    periods = F.when(F.col("asked"), F.array(overall, by_year)).otherwise(F.array(overall))
    counts = (
        found.join(asked, [*place, "term"], "left")
        .select(*place, "term", "id", F.explode(periods).alias("p"))
        .groupBy(*place, "term", "p.yearly", "p.year").agg(F.count_distinct("id").alias("count"))
    )
    path = new_run_dir(spark, "term-counts")
    counts.write.parquet(path)
    return spark.read.schema(counts.schema).parquet(path)


def serve_requests(requests: DataFrame, papers: DataFrame, lex: Lexicons) -> DataFrame:
    """Rows of every valid request's report, in one long table keyed by request_id.

    Requests are validated first; the distinct parameter sets then drive one
    set-based computation per report family, never one job per request:

    * series reports: the four monthly series of every served domain, fitted and
      banded per (domain, report) with grouped windows;
    * top reports: paper counts per (domain, column, kind, term), ranked once
      and cut at each request's top_n, with shares per request;
    * trend reports: yearly paper counts of the requested terms only, joined
      back to the requests with found and peak. Both kinds of counts come from
      one pass over the texts.

    Columns: request_id, report, domain, kind ('month', 'grid', 'top', 'trend'),
    i, period (month or year), term, value, x, fitted, lower, upper, percent,
    rank, label, found, peak.
    """
    from pyspark.sql import Window

    from corpuslens.functions.ranking import top_k_per_group

    checked = validate_requests(requests).where("valid").join(
        requests.select("request_id", "report", "domain"), "request_id")
    rows = _family_rows(papers)

    # Series reports.
    series = _served_series(rows).withColumn("x", month_start_day("month"))
    banded = trend.series_with_band(series, "month", "x", "value", by=["family", "report"])
    series_req = checked.where(F.col("report").isin(list(SERIES_REPORTS))).select("request_id", "report", "domain")
    series_out = series_req.join(
        banded.withColumnRenamed("family", "domain"), ["domain", "report"]
    ).select(
        "request_id", "report", "domain", "kind", "i", F.col("month").alias("period"),
        F.lit(None).cast("string").alias("term"), "value", "x", "fitted", "lower", "upper",
        F.lit(None).cast("double").alias("percent"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("boolean").alias("found"),
        F.lit(None).cast("long").alias("peak"),
    )

    # Top and trend requests, and the terms that trends ask for.
    spec = F.create_map(*[x for name, (kind, col) in TOP_REPORT_SPECS.items()
                          for x in (F.lit(name), F.struct(F.lit(kind).alias("kind"), F.lit(col).alias("column")))])
    top_req = checked.where(F.col("report").isin(list(TOP_REPORTS))).select(
        "request_id", "report", "domain", "top_n_used",
        F.element_at(spec, F.col("report")).getField("kind").alias("kind"),
        F.element_at(spec, F.col("report")).getField("column").alias("column"),
    )
    trend_req = checked.where(F.col("report").isin(list(TREND_REPORTS))).select(
        "request_id", "report", "domain", F.col("column_used").alias("column"),
        F.when(F.col("report") == "word_trends", F.lit("word")).otherwise(F.lit("bigram")).alias("kind"),
        F.explode(F.array_distinct("terms_used")).alias("term"),
    )
    counts = _term_counts(rows, lex, top_req, trend_req)

    # Top reports.
    wanted = top_req.groupBy("domain", "kind", "column").agg(F.max("top_n_used").alias("depth"))
    ranked = top_k_per_group(
        counts.where(~F.col("yearly")).join(wanted, ["domain", "kind", "column"]),
        ["domain", "kind", "column"], [F.desc("count"), F.asc("term")], "depth", "term", rank_name="pos",
    )
    per_request = top_req.join(ranked, ["domain", "kind", "column"]).where(F.col("pos") <= F.col("top_n_used"))
    wr = Window.partitionBy("request_id")
    share = per_request.withColumn("total", F.sum("count").over(wr)).withColumn("listed", F.count("*").over(wr)) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy(F.desc("count"),
                                                                                         F.desc("term"))))
    top_out = share.select(
        "request_id", "report", "domain", F.lit("top").alias("kind"), F.lit(None).cast("int").alias("i"),
        F.lit(None).cast("string").alias("period"), "term", F.col("count").cast("double").alias("value"),
        F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("fitted"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        (F.lit(100.0) * F.try_divide(F.col("count").cast("double"), F.col("total").cast("double"))).alias("percent"),
        F.col("rank").cast("int").alias("rank"),
        F.when((F.col("listed") <= 7) | (F.col("rank") <= 6), F.col("term")).otherwise(F.lit("Other")).alias("label"),
        F.lit(None).cast("boolean").alias("found"), F.lit(None).cast("long").alias("peak"),
    )

    # Trend reports.
    yearly = counts.where("yearly")
    yearly = yearly.withColumn("peak", F.max("count").over(Window.partitionBy("domain", "column", "kind", "term")))
    trend_out = trend_req.join(yearly, ["domain", "column", "kind", "term"], "left").select(
        "request_id", "report", "domain", F.lit("trend").alias("kind"), F.lit(None).cast("int").alias("i"),
        F.col("year").alias("period"), "term", F.col("count").cast("double").alias("value"),
        F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("fitted"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        F.lit(None).cast("double").alias("percent"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("label"), F.col("count").isNotNull().alias("found"),
        F.col("peak").cast("long").alias("peak"),
    )
    return series_out.unionByName(top_out).unionByName(trend_out).orderBy("request_id", "kind", "i", "period",
                                                                          "rank", "term")
