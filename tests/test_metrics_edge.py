"""Monthly metrics, term counts and trend fits on the seven-row edge fixture."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuslens.functions.columns import month_start_day
from corpuslens.functions.lexicons import Lexicons
from corpuslens.functions.stats import T_975_TABLE, t_quantile_975, t_quantile_975_value
from corpuslens.operators import metrics, terms, trend

from fixtures import STOP_WORDS, edge_papers

LEX = Lexicons(stop_words=STOP_WORDS)


def as_dict(df, key="month", value="value"):
    return {r[key]: r[value] for r in df.collect()}


def test_monthly_series_per_domain(spark):
    p = edge_papers(spark)
    assert as_dict(metrics.papers_per_month(p, "hep-ex")) == {"2012-07": 2, "2012-09": 1, "2013-01": 1}
    assert as_dict(metrics.papers_per_month(p, "cs")) == {"2013-01": 2}
    assert as_dict(metrics.avg_words_per_month(p, "hep-ex", "title")) == {"2012-07": 5.0, "2012-09": 1.0,
                                                                          "2013-01": 7.0}
    assert as_dict(metrics.avg_words_per_month(p, "hep-ex", "summary")) == {"2012-07": 6.5, "2012-09": 1.0,
                                                                            "2013-01": None}
    assert as_dict(metrics.avg_authors_per_month(p, "hep-ex")) == {"2012-07": 2.0, "2012-09": 0.0, "2013-01": None}
    assert as_dict(metrics.avg_words_per_month(p, "cs", "title")) == {"2013-01": 3.5}
    assert as_dict(metrics.avg_words_per_month(p, "cs", "summary")) == {"2013-01": 5.0}
    assert as_dict(metrics.avg_authors_per_month(p, "cs")) == {"2013-01": 1.5}


def test_rows_variants_count_every_row_of_one_exact_slice(spark):
    p = edge_papers(spark)
    assert as_dict(metrics.avg_words_per_month_rows(p, "cs.LG", "title")) == {"2013-01": 3.5}
    assert as_dict(metrics.avg_authors_per_month_rows(p, "cs.LG")) == {"2013-01": 1.5}
    # The exact key of 'cs' matches no slice.
    assert metrics.avg_words_per_month_rows(p, "cs", "title").count() == 0


def test_prefix_is_a_plain_string_prefix(spark):
    p = edge_papers(spark)
    from corpuslens.sources.tables import domain_prefix_rows

    assert domain_prefix_rows(p, "cs").count() == 3
    assert domain_prefix_rows(p, "hep-ex").count() == 4
    assert domain_prefix_rows(p, "hep_ex").count() == 4
    assert domain_prefix_rows(p, "hep-ph").count() == 0


def test_top_words_and_bigrams_count_papers_once(spark):
    p = edge_papers(spark)
    top = terms.top_words(p, LEX, "cs", "cleaned_title", 20)
    assert [tuple(r) for r in top.collect()] == [("learning", 2), ("deep", 1), ("machine", 1)]
    top2 = terms.top_bigrams(p, LEX, "cs", "cleaned_title", 20)
    assert [tuple(r) for r in top2.collect()] == [("deep learning", 1), ("learning machine", 1),
                                                   ("machine learning", 1)]
    assert terms.top_words(p, LEX, "cs", "cleaned_title", 1).collect()[0]["word"] == "learning"


def test_occurrence_counts_count_every_occurrence(spark):
    p = edge_papers(spark)
    occ = terms.top_terms_occurrences(p, LEX, "cs.LG", "cleaned_title", 20, "word")
    assert [tuple(r) for r in occ.collect()] == [("learning", 3), ("machine", 2), ("deep", 1)]
    occ2 = terms.top_terms_occurrences(p, LEX, "cs.LG", "cleaned_title", 20, "bigram")
    assert [tuple(r) for r in occ2.collect()] == [("machine learning", 2), ("deep learning", 1),
                                                   ("learning machine", 1)]


def test_word_trend_matches_exactly(spark):
    p = edge_papers(spark)
    words = ["collision", "decay", "search", "Decay", " search", "decay"]
    got = terms.term_trend(p, LEX, words, "hep-ex", "cleaned_title", "word")
    assert [tuple(r) for r in got.collect()] == [("2012", "search", 1), ("2013", "decay", 1)]
    assert terms.term_trend(p, LEX, [], "hep-ex", "cleaned_title", "word").count() == 0


def test_paper_counts_never_exceed_occurrences(spark, sf001):
    from corpuslens.sources import tables

    p = tables.read_table(spark, sf001, "papers")
    lex = Lexicons.from_tables(stop_words=tables.read_table(spark, sf001, "stop_words"))
    rows = p.where(F.col("harvest_domain") == "cs.LG")
    papers = terms.paper_counts(rows, lex, "cleaned_title", "word")
    occ = terms.occurrence_counts(rows, lex, "cleaned_title", "word").withColumnRenamed("count", "occ")
    assert papers.join(occ, "word").where(F.col("count") > F.col("occ")).count() == 0


def test_repeating_rows_changes_nothing(spark):
    p = edge_papers(spark)
    doubled = p.unionByName(p)
    for fn in (lambda d: metrics.papers_per_month(d, "hep-ex"), lambda d: metrics.avg_words_per_month(d, "cs"),
               lambda d: metrics.avg_authors_per_month(d, "hep-ex"),
               lambda d: terms.top_words(d, LEX, "cs", "cleaned_title", 20)):
        assert sorted(map(tuple, fn(p).collect())) == sorted(map(tuple, fn(doubled).collect()))


def _series(spark):
    s = metrics.papers_per_month(edge_papers(spark), "hep-ex")
    return s.withColumn("x", month_start_day("month"))


def test_trend_fit_and_band_match_the_worked_example(spark):
    fit = trend.trend_fit(_series(spark)).first()
    assert fit["n"] == 3
    assert fit["slope"] == pytest.approx(-0.004678229, abs=1e-9)
    assert fit["intercept"] == pytest.approx(74.332421, abs=1e-6)
    band = trend.trend_band(_series(spark)).orderBy("i").collect()
    assert len(band) == 100
    assert band[0]["x"] == 15522 and band[-1]["x"] == 15706
    assert band[0]["fitted"] == pytest.approx(1.716948, abs=1e-6)
    assert band[0]["upper"] - band[0]["fitted"] == pytest.approx(5.723909, abs=1e-6)
    assert band[-1]["fitted"] == pytest.approx(0.856154, abs=1e-6)
    assert band[-1]["upper"] - band[-1]["fitted"] == pytest.approx(6.508259, abs=1e-6)


def test_band_agrees_with_numpy_least_squares(spark, sf001):
    from corpuslens.plans import queries

    pts = queries._monthly_points(spark, sf001).orderBy("x").collect()
    x = np.array([r["x"] for r in pts])
    y = np.array([float(r["value"]) for r in pts])
    X = np.column_stack([np.ones_like(x), x])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    n = len(x)
    resid = y - X @ beta
    s2 = resid @ resid / (n - 2)
    cov = s2 * np.linalg.inv(X.T @ X)
    band = queries.trend_band(spark, sf001).orderBy("i").collect()
    for r in (band[0], band[37], band[-1]):
        x0 = np.array([1.0, r["x"]])
        half = t_quantile_975_value(n - 2) * np.sqrt(x0 @ cov @ x0)
        assert r["fitted"] == pytest.approx(x0 @ beta, rel=1e-6)
        assert r["upper"] - r["fitted"] == pytest.approx(half, rel=1e-6)


def test_null_rules_of_the_fit(spark):
    one = spark.createDataFrame([("2012-01", 3.0)], "month string, value double").withColumn(
        "x", month_start_day("month"))
    assert tuple(trend.trend_fit(one).first()) == (1, None, None)
    band = trend.trend_band(one).collect()
    assert len(band) == 100 and all(r["fitted"] is None and r["lower"] is None for r in band)
    empty = one.where(F.lit(False))
    assert trend.trend_band(empty).count() == 0
    assert trend.series_with_band(empty).count() == 0


def _t_cdf(t: float, dof: int) -> float:
    """Student t CDF by numerical integration of the density (brute force, for the check only)."""
    from math import exp, lgamma, pi, sqrt

    c = exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(dof * pi)
    xs = np.linspace(0.0, t, 400001)
    dens = c * (1 + xs**2 / dof) ** (-(dof + 1) / 2)
    return 0.5 + np.trapezoid(dens, xs)


@pytest.mark.parametrize("dof", [1, 2, 3, 5, 10, 17, 30])
def test_t_table_values_are_the_975_quantile(dof):
    assert _t_cdf(T_975_TABLE[dof - 1], dof) == pytest.approx(0.975, abs=2e-7)


@pytest.mark.parametrize("dof, expected", [(31, None), (40, None), (100, 1.983972), (1000, None)])
def test_t_expansion_beyond_the_table(spark, dof, expected):
    got = spark.range(1).select(t_quantile_975(F.lit(dof)).alias("t")).first()["t"]
    if expected is not None:
        assert got == pytest.approx(expected, abs=1e-6)
    assert _t_cdf(got, dof) == pytest.approx(0.975, abs=2e-7)


def test_term_share_ranks_and_labels(spark):
    top = spark.createDataFrame([(f"w{i}", 10 - i) for i in range(9)], "word string, count bigint")
    rows = trend.term_share(top, "word").collect()
    assert sum(r["percent"] for r in rows) == pytest.approx(100.0)
    assert [r["label"] for r in rows][:6] == [f"w{i}" for i in range(6)]
    assert all(r["label"] == "Other" for r in rows[6:])
    tied = spark.createDataFrame([("a", 1), ("b", 1)], "word string, count bigint")
    assert [r["term"] for r in trend.term_share(tied, "word").collect()] == ["b", "a"]


def test_term_coverage(spark):
    trend_rows = spark.createDataFrame([("2012", "search", 2), ("2013", "search", 5), ("20x3", "decay", 9)],
                                       "year string, word string, count bigint")
    got = {r["term"]: tuple(r)[1:] for r in trend.term_coverage(trend_rows, ["search", "decay", "zzz"]).collect()}
    assert got == {"search": (True, 5, 2), "decay": (False, None, 0), "zzz": (False, None, 0)}
