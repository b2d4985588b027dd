"""Named query runners: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder holding the stored tables as ``<name>.parquet``
(papers, feed_entries, harvest_requests, report_requests and the lexicons).
Each runner reads the whole tables it needs and applies one library operator
with its default parameters; the operators themselves take DataFrames and
parameters and can be called directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.columns import month_start_day
from corpuslens.functions.lexicons import Lexicons
from corpuslens.functions.text import with_sentiment
from corpuslens.operators import enrich, metrics, terms, trend
from corpuslens.plans import reports
from corpuslens.session import new_run_dir
from corpuslens.sources import tables


def _papers(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.scan_fixed_schema(spark, tables.table_path(base_dir, "papers"))


def _lexicons(spark: SparkSession, base_dir: str, *names: str) -> Lexicons:
    read = {n: tables.read_table(spark, base_dir, n) for n in names}
    return Lexicons.from_tables(
        stop_words=read.get("stop_words"),
        noun_lemmas=read.get("noun_lemmas"),
        noun_exceptions=read.get("noun_exceptions"),
        sentiment_lexicon=read.get("sentiment_lexicon"),
    )


def _stop(spark, base_dir) -> Lexicons:
    return _lexicons(spark, base_dir, "stop_words")


# Monthly metrics of a domain family -------------------------------------------------

def papers_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct papers per month of the hep-ex family; months without papers are absent."""
    return metrics.papers_per_month(_papers(spark, base_dir), "hep-ex")


def avg_words_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean abstract length in words per month of the hep-ex family, over distinct (id, date, abstract)."""
    return metrics.avg_words_per_month(_papers(spark, base_dir), "hep-ex", "summary")


def avg_authors_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean authors per paper per month of the hep-ex family, over distinct (id, date, authors)."""
    return metrics.avg_authors_per_month(_papers(spark, base_dir), "hep-ex")


def avg_words_per_month_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean abstract length per month over every row of the exact hep-ex slice."""
    return metrics.avg_words_per_month_rows(_papers(spark, base_dir), "hep-ex", "summary")


def avg_authors_per_month_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean authors per month over every row of the exact hep-ex slice."""
    return metrics.avg_authors_per_month_rows(_papers(spark, base_dir), "hep-ex")


def distinct_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (id, date, abstract) triples of the cs family."""
    return metrics.distinct_papers(_papers(spark, base_dir), "cs", "summary")


def domain_monthly_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Papers, mean title and abstract words and mean authors per exact domain and month."""
    return metrics.domain_monthly_overview(_papers(spark, base_dir))


def papers_per_month_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct papers per exact domain and month (HyperLogLog++)."""
    return metrics.papers_per_month_approx(_papers(spark, base_dir))


def summary_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile abstract length per exact domain."""
    return metrics.summary_length_quantiles(_papers(spark, base_dir))


def sentiment_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean title and abstract sentiment per exact domain and month over distinct papers."""
    lex = _lexicons(spark, base_dir, "sentiment_lexicon")
    papers = _papers(spark, base_dir)
    rows = tables.spread_for_cpu(papers.select("harvest_domain", "id", "submission_date", "title", "summary"))
    scored = with_sentiment(rows, {"sentiment_title": "title", "sentiment_summary": "summary"}, lex.sentiment)
    return metrics.sentiment_by_month(scored)


# Terms ----------------------------------------------------------------------------

def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 title words found in the most distinct hep-ex papers (the flagship query)."""
    return terms.top_words(_papers(spark, base_dir), _stop(spark, base_dir), "hep-ex", "cleaned_title", 20)


def top_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 title word pairs found in the most distinct hep-ex papers."""
    return terms.top_bigrams(_papers(spark, base_dir), _stop(spark, base_dir), "hep-ex", "cleaned_title", 20)


def word_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct hep-ex papers per year whose title holds collision, decay or search."""
    return terms.term_trend(_papers(spark, base_dir), _stop(spark, base_dir), reports.DEFAULT_WORDS, "hep-ex",
                            "cleaned_title", "word")


def bigram_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct hep-ex papers per year whose title holds higgs boson, machine learning or dark matter."""
    return terms.term_trend(_papers(spark, base_dir), _stop(spark, base_dir), reports.DEFAULT_BIGRAMS, "hep-ex",
                            "cleaned_title", "bigram")


def top_words_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent title words of the exact hep-ex slice, every occurrence counted."""
    return terms.top_terms_occurrences(_papers(spark, base_dir), _stop(spark, base_dir), "hep-ex",
                                       "cleaned_title", 20, "word")


def top_bigrams_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent title word pairs of the exact hep-ex slice."""
    return terms.top_terms_occurrences(_papers(spark, base_dir), _stop(spark, base_dir), "hep-ex",
                                       "cleaned_title", 20, "bigram")


def word_trend_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly occurrences of collision, decay and search in titles of the exact hep-ex slice."""
    return terms.term_trend_occurrences(_papers(spark, base_dir), _stop(spark, base_dir), reports.DEFAULT_WORDS,
                                        "hep-ex", "cleaned_title", "word")


def bigram_trend_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly occurrences of the default word pairs in titles of the exact hep-ex slice."""
    return terms.term_trend_occurrences(_papers(spark, base_dir), _stop(spark, base_dir), reports.DEFAULT_BIGRAMS,
                                        "hep-ex", "cleaned_title", "bigram")


def top_words_by_domain_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 title words in the most papers for every exact domain and year."""
    return terms.top_words_by_domain_year(_papers(spark, base_dir), _stop(spark, base_dir), "cleaned_title", 20)


def top_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 abstract words of the cs family by papers, counting only candidate words' pairs."""
    return terms.top_words_approx(_papers(spark, base_dir), _stop(spark, base_dir), "cs", "cleaned_summary", 20)


def latest_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest 500 distinct papers listed under hep-ex, with their rank."""
    return terms.latest_papers(_papers(spark, base_dir), "hep-ex", 500)


# Row-level enrichment ----------------------------------------------------------------

def clean_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default-cleaner tokens of every stored title and abstract."""
    return enrich.clean_tokens_table(_papers(spark, base_dir), _stop(spark, base_dir))


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Letter-only word tokens of every stored title and abstract."""
    return enrich.word_tokens_table(_papers(spark, base_dir))


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word tokens of every title and abstract without stop words."""
    return enrich.remove_stopwords_table(_papers(spark, base_dir), _stop(spark, base_dir))


def lemmatize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop-word-free word tokens of every title and abstract mapped to noun lemmas."""
    lex = _lexicons(spark, base_dir, "stop_words", "noun_lemmas", "noun_exceptions")
    return enrich.lemmatize_table(_papers(spark, base_dir), lex)


def clean_lemmas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lemmatizing-cleaner tokens of every stored title and abstract."""
    lex = _lexicons(spark, base_dir, "stop_words", "noun_lemmas", "noun_exceptions")
    return enrich.clean_lemmas_table(_papers(spark, base_dir), lex)


def sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment of every stored raw title and abstract."""
    return enrich.sentiment_table(_papers(spark, base_dir), _lexicons(spark, base_dir, "sentiment_lexicon"))


def record_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-space word counts of title and abstract and author counts of every row."""
    return enrich.record_lengths(_papers(spark, base_dir))


def period_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month and year labels of every row's submission date."""
    return enrich.period_keys(_papers(spark, base_dir))


def explode_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cleaned title token of every stored row, with its position."""
    return enrich.explode_tokens(_papers(spark, base_dir), _stop(spark, base_dir), "cleaned_title")


def explode_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per adjacent cleaned title token pair of every stored row."""
    return enrich.explode_bigrams(_papers(spark, base_dir), _stop(spark, base_dir), "cleaned_title")


# Default terms of the term filter: two that occur, two that show matching is
# exact (case and padding), and one ordinary word.
FILTER_TERMS = ("learning", "network", "decay", "Decay", " search")


def filter_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of a few chosen words each row's cleaned title holds, and how often."""
    return enrich.filter_terms(_papers(spark, base_dir), _stop(spark, base_dir), FILTER_TERMS, "cleaned_title")


# Scans ------------------------------------------------------------------------------

def scan_fixed_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored papers read with the declared schema."""
    return _papers(spark, base_dir)


def scan_inferred_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored papers read with the file's own schema."""
    return tables.scan_inferred_schema(spark, tables.table_path(base_dir, "papers"))


def domain_prefix_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the hep-ex family, cross-listed repeats kept."""
    rows = tables.domain_prefix_rows(_papers(spark, base_dir), "hep-ex")
    return rows.select(*tables.RAW_COLUMNS, "domain_key")


def scan_available_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of hep-ex, cs.AI and cs.SI from 2000 to 2024, absent years skipped."""
    return tables.scan_available_years(_papers(spark, base_dir), ["hep-ex", "cs.AI", "cs.SI"], 2000, 2025)


# Trend statistics -----------------------------------------------------------------

def _monthly_points(spark: SparkSession, base_dir: str) -> DataFrame:
    series = metrics.papers_per_month(_papers(spark, base_dir), "hep-ex")
    return series.withColumn("x", month_start_day("month"))


def trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of hep-ex monthly paper counts against the day number."""
    return trend.trend_fit(_monthly_points(spark, base_dir), "x", "value")


def trend_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted values and 95% band of the mean at 100 points across the hep-ex monthly series."""
    return trend.trend_band(_monthly_points(spark, base_dir), "x", "value").orderBy("i")


def term_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of the top 20 cs title words in their total, ranked and labelled."""
    top = terms.top_words(_papers(spark, base_dir), _stop(spark, base_dir), "cs", "cleaned_title", 20)
    return trend.term_share(top, "word")


# Requested terms of the coverage check: three defaults plus two that never match
# (a capitalised form and an absent word).
COVERAGE_TERMS = ("collision", "decay", "search", "Decay", "zzz")


def term_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each requested hep-ex title word was found, its peak and its number of years."""
    rows = terms.term_trend(_papers(spark, base_dir), _stop(spark, base_dir), COVERAGE_TERMS, "hep-ex",
                            "cleaned_title", "word")
    return trend.term_coverage(rows, COVERAGE_TERMS, "word")


def term_trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of each default word's yearly hep-ex paper counts."""
    rows = terms.term_trend(_papers(spark, base_dir), _stop(spark, base_dir), reports.DEFAULT_WORDS, "hep-ex",
                            "cleaned_title", "word")
    return trend.term_trend_fit(rows, reports.DEFAULT_WORDS, "word")


def monthly_series_all_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four monthly metrics of every exact domain, one row per domain, month and metric."""
    overview = metrics.domain_monthly_overview(_papers(spark, base_dir))
    return overview.select(
        "domain_key", "month", month_start_day("month").alias("x"),
        F.explode(F.array(
            F.struct(F.lit("papers").alias("metric"), F.col("papers").cast("double").alias("value")),
            F.struct(F.lit("avg_title_words").alias("metric"), F.col("avg_title_words").alias("value")),
            F.struct(F.lit("avg_summary_words").alias("metric"), F.col("avg_summary_words").alias("value")),
            F.struct(F.lit("avg_authors").alias("metric"), F.col("avg_authors").alias("value")),
        )).alias("m"),
    ).select("domain_key", "month", "x", "m.metric", "m.value")


def trend_fits_all_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend lines of all four monthly metrics for every exact domain, in one job."""
    series = monthly_series_all_domains(spark, base_dir)
    return trend.trend_fit(series, "x", "value", ["domain_key", "metric"]).orderBy("domain_key", "metric")


# Reports ---------------------------------------------------------------------------

def _series_report(name):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return reports.series_report(_papers(spark, base_dir), name, "hep-ex")

    run.__name__ = f"report_{name}"
    run.__doc__ = f"The {name} report for hep-ex: series, fitted line, 95% band and grid."
    return run


report_papers_per_month = _series_report("papers_per_month")
report_avg_title_length = _series_report("avg_title_length")
report_avg_summary_length = _series_report("avg_summary_length")
report_avg_authors = _series_report("avg_authors")


def _top_report(name):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return reports.top_report(_papers(spark, base_dir), _stop(spark, base_dir), name, "hep-ex", 20)

    run.__name__ = f"report_{name}"
    run.__doc__ = f"The {name} report for hep-ex: top 20 terms with their shares."
    return run


report_top_words_title = _top_report("top_words_title")
report_top_words_summary = _top_report("top_words_summary")
report_top_bigrams_title = _top_report("top_bigrams_title")
report_top_bigrams_summary = _top_report("top_bigrams_summary")


def report_word_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word_trends report for hep-ex: yearly counts, found and peak per word."""
    return reports.trend_report(_papers(spark, base_dir), _stop(spark, base_dir), "word_trends", "hep-ex")


def report_bigram_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bigram_trends report for hep-ex abstracts: yearly counts, found and peak."""
    return reports.trend_report(_papers(spark, base_dir), _stop(spark, base_dir), "bigram_trends", "hep-ex")


def report_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each report request checked, with its error or resolved parameters."""
    return reports.validate_requests(tables.read_table(spark, base_dir, "report_requests"))


def named_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid report request served with the rows of its report."""
    return reports.serve_requests(tables.read_table(spark, base_dir, "report_requests"), _papers(spark, base_dir),
                                  _stop(spark, base_dir))


def term_emergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title words of the cs family whose share of papers is new or rising fast in the last three years."""
    from corpuslens.operators.emergence import term_emergence as emergence

    return emergence(_papers(spark, base_dir), _stop(spark, base_dir), "cs", "cleaned_title")


def term_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The year in which each hep-ex title word and word pair gained most."""
    from corpuslens.operators.emergence import term_surges as surges

    return surges(_papers(spark, base_dir), _stop(spark, base_dir))


def term_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order in which the stored domains took up each title word pair."""
    from corpuslens.operators.emergence import term_spread as spread

    return spread(_papers(spark, base_dir), _stop(spark, base_dir))


def column_measures_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct main categories and mean number of categories per month of the hep-ex family."""
    return metrics.column_measures_per_month(_papers(spark, base_dir))


def term_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of yearly paper shares for each pair of the top 10 hep-ex title words."""
    from corpuslens.operators.emergence import term_correlation as correlation

    return correlation(_papers(spark, base_dir), _stop(spark, base_dir), "hep-ex")


def term_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Papers per domain, year and title term, from a newly built index."""
    from corpuslens.operators.term_index import TermIndex

    index = TermIndex(spark, new_run_dir(spark, "term-index"))
    index.refresh(_papers(spark, base_dir), _stop(spark, base_dir))
    return index.counts()
