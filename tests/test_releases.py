"""Releases are seen whole, and the published data set has one record per paper."""

from __future__ import annotations

import datetime

import pytest

from corpuslens.functions.lexicons import Lexicons
from corpuslens.operators.dataset import paper_records
from corpuslens.plans import jobs
from corpuslens.sources import releases
from corpuslens.sources.tables import STORED_SCHEMA

from fixtures import SENTIMENT, STOP_WORDS, edge_papers

D = datetime.date
LEX = Lexicons(stop_words=STOP_WORDS, sentiment={w: (p, i, m) for w, p, i, m in SENTIMENT})


def test_one_record_per_paper(spark):
    rows = [  # made up: versions, a cross-listing, a repeated row, texts that are missing in some rows
        ("Old", "old", D(2020, 1, 1), "av1", ["X"], "cs.AI", ["cs.AI", "old"], "cs.AI"),
        ("", None, D(2020, 2, 1), "av12", [], "cs.LG", ["cs.LG", None], "cs.LG"),
        ("New", "", D(2020, 2, 1), "av12", None, "cs.AI", ["cs.AI", "cs.LG"], "cs.AI"),
        ("New", "", D(2020, 2, 1), "av12", None, "cs.AI", ["cs.AI", "cs.LG"], "cs.AI"),
        ("None", None, D(2019, 1, 1), "a", ["Y"], "z", None, "math"),
        (None, None, D(2021, 1, 1), "bv1234567890", None, "q", None, "q"),
        ("Line", None, D(2021, 1, 1), "bv1\n", None, "q", [], "q"),
    ]
    papers = spark.createDataFrame(rows, STORED_SCHEMA)
    got = sorted(tuple(r) for r in paper_records(papers).collect())
    assert got == [
        ("a", 12, D(2019, 1, 1), "New", "", [], "cs.AI", ["cs.AI", "cs.LG"], ["cs.AI", "cs.LG", "math"]),
        ("bv1\n", None, D(2021, 1, 1), "Line", None, None, "q", [], ["q"]),
        ("bv1234567890", None, D(2021, 1, 1), None, None, None, "q", [], ["q"]),
    ]
    again = papers.unionByName(papers).orderBy("title").repartition(5)
    assert sorted(tuple(r) for r in paper_records(again).collect()) == got
    assert paper_records(papers.limit(0)).count() == 0


def test_a_release_with_repeated_keys_is_not_shown(spark):
    name = jobs.new_table_name("release")
    first = releases.publish(spark.range(3), name, ["id"])
    with pytest.raises(ValueError, match="isn't published"):
        releases.publish(spark.range(5).union(spark.range(1)), name, ["id"])
    assert spark.table(name).count() == 3
    releases.publish(spark.range(7), name, ["id"])
    assert spark.table(name).count() == 7 and first.count() == 3  # a reader of the old release keeps it


def test_domains_change_all_at_once_or_not_at_all(spark, monkeypatch):
    papers, name = edge_papers(spark), jobs.new_table_name("domains")

    def rows():
        return sorted(tuple(r) for r in spark.table(name).groupBy("domain_key", "year").count().collect())

    loaded = jobs.enrich_and_publish(papers, LEX, name, ["hep-ex", "cs.AI", "cs.LG"])
    assert sorted(map(str, loaded.collect())) == sorted(map(str, jobs.enrich_and_load(papers, LEX, jobs.new_table_name("same")).collect()))
    before = rows()

    def stop(*_):  # the last step before the new rows are shown
        raise KeyboardInterrupt

    later = papers.where("submission_date >= '2013-01-01'")
    monkeypatch.setattr(type(loaded), "coalesce", stop)
    with pytest.raises(KeyboardInterrupt):
        jobs.enrich_and_publish(later, LEX, name, ["hep-ex", "cs.AI"])
    monkeypatch.undo()
    assert rows() == before
    jobs.enrich_and_publish(later.where("harvest_domain <> 'cs.AI'"), LEX, name, ["hep-ex", "cs.AI"])
    assert rows() == [("cs_LG", 2013, 2), ("hep_ex", 2013, 1)]
