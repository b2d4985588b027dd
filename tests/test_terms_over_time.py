"""Emergence, correlation, trend lines, monthly sentiment and the lemma load on small hand-worked inputs."""

from __future__ import annotations

import datetime

import pytest

from corpuslens.functions.lexicons import Lexicons
from corpuslens.operators import emergence, metrics, trend
from corpuslens.plans import jobs
from corpuslens.sources.tables import STORED_SCHEMA
from corpuslens.streaming import feeds

from fixtures import STOP_WORDS, edge_papers

D = datetime.date
LEX = Lexicons(stop_words=STOP_WORDS, lemmas=["decay", "search"])

# Made-up titles: four papers of 2019, two of 2020.
TITLES = {2019: ["colour map", "graph theory", "graph colour", "graph map"], 2020: ["quantum theory", "quantum theory"]}


def papers(spark, titles=TITLES):
    rows = [(t, None, D(year, 5, 1), f"{year}-{i}", None, "cs.DM", ["cs.DM"], "cs.DM")
            for year, listed in titles.items() for i, t in enumerate(listed)]
    return spark.createDataFrame(rows, STORED_SCHEMA)


def test_terms_that_are_new_or_grew(spark):
    got = emergence.term_emergence(papers(spark), LEX, recent_years=1, min_papers=2).collect()
    assert [tuple(r) for r in got] == [
        (1, "quantum", "2020", 2, 0, 1.0, 0.0, None, True), (2, "theory", "2019", 2, 1, 1.0, 0.25, 4.0, False)]


def test_every_emerging_term_is_returned(spark):
    new = " ".join(f"q{a}{b}" for a in "abcdefghijklmno" for b in "abcdefghij")
    got = emergence.term_emergence(papers(spark, {2019: ["old"], 2020: [new] * 3}), LEX, recent_years=1)
    assert got.count() == 150


def test_correlation_of_yearly_shares(spark):
    got = emergence.term_correlation(papers(spark), LEX, "cs", ["graph", "quantum", "theory"]).collect()
    assert [(r["term_a"], r["term_b"], r["years"]) for r in got] == [("graph", "quantum", 2), ("graph", "theory", 2), ("quantum", "theory", 2)]
    assert [r["correlation"] for r in got] == pytest.approx([-1, -1, 1])


def test_line_through_yearly_counts(spark):
    counts = spark.createDataFrame([("2019", "decay", 1), ("2020", "decay", 366)], "year string, word string, count long")
    decay, missing = trend.term_trend_fit(counts, ["decay", "zzz"]).collect()
    assert (decay["term"], decay["n"]) == ("decay", 2) and decay["slope"] == pytest.approx(1.0)
    assert tuple(missing) == ("zzz", 0, None, None)


def test_monthly_sentiment_counts_repeated_rows_once(spark):
    rows = [("p1", D(2020, 1, 2), "a", "b", 0.5, 0.0)] * 2 + [("p2", D(2020, 1, 30), "c", None, 0.0, 1.0), ("p3", D(2020, 2, 1), "d", "", -0.5, 0.25)]
    scored = spark.createDataFrame([("hep-ex", *r) for r in rows], "harvest_domain string, id string, submission_date date, "
                                   "title string, summary string, sentiment_title float, sentiment_summary float")
    got = [tuple(r) for r in metrics.sentiment_by_month(scored).collect()]
    assert got == [("hep_ex", "2020-01", 2, 0.25, 0.5), ("hep_ex", "2020-02", 1, -0.5, 0.25)]


def test_load_with_lemmas(spark):
    table = jobs.enrich_and_load(edge_papers(spark), LEX, jobs.new_table_name("lemmas"), "lemmas")
    got = {r["id"]: r["cleaned_title"] for r in table.collect()}
    assert got["p3"] == ["decay"] and got["p4"] == ["b", "decay", "search", "tev"]


def test_streams_without_any_entry_have_no_rows(spark, scratch_dir):
    nowhere = f"{scratch_dir}/nothing-stored"
    assert feeds.read_ingested(spark, nowhere).count() == feeds.read_stream_rejects(spark, nowhere).count() == 0
    assert feeds.read_changelog(spark, f"{nowhere}/changes", ["domain_key", "month"], "papers").count() == 0
    assert feeds.read_enriched_stream_table(spark, nowhere).count() == 0
