"""The stored term index gives the same answers as the texts, and rewrites only what changed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpuslens.functions.lexicons import Lexicons
from corpuslens.operators import terms
from corpuslens.operators.term_index import TermIndex
from corpuslens.session import new_run_dir
from corpuslens.sources import tables
from tests.fixtures import STOP_WORDS, edge_papers

LEX = Lexicons(stop_words=STOP_WORDS)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_answers_equal_those_from_the_texts(spark, sf0001):
    papers = tables.scan_fixed_schema(spark, tables.table_path(sf0001, "papers"))
    index = TermIndex(spark, new_run_dir(spark, "index"))
    index.refresh(papers, LEX)
    for domain in ("cs", "hep-ex"):
        assert index.top_terms(domain).collect() == terms.top_words(papers, LEX, domain).collect()
        assert index.top_terms(domain, 20, "pair").collect() == terms.top_bigrams(papers, LEX, domain).collect()
        words = [r["term"] for r in index.top_terms(domain, 5).collect()] + ["no-such-word", None]
        assert index.term_trend(domain, words).collect() == terms.term_trend(papers, LEX, words, domain).collect()


def test_only_changed_slices_are_written(spark):
    papers = edge_papers(spark)
    index = TermIndex(spark, new_run_dir(spark, "index"))
    assert _rows(index.counts()) == []
    assert index.refresh(papers, LEX) == 4
    first = _rows(index.counts())
    assert ("cs_AI", 2013, "pair", "machine learning", 1) in first and ("hep_ex", 2012, "word", "higgs", 1) in first
    assert index.refresh(papers.unionByName(papers).orderBy(F.desc("id")), LEX) == 0
    assert _rows(index.counts()) == first
    changed = papers.withColumn("title", F.when(F.col("id") == "p6", "Deep water").otherwise(F.col("title"))).where("harvest_domain <> 'cs.AI'")
    assert index.refresh(changed, LEX) == 1
    fresh = TermIndex(spark, new_run_dir(spark, "index"))
    fresh.refresh(changed, LEX)
    assert _rows(index.counts()) == _rows(fresh.counts()) != first
    assert index.refresh(changed, Lexicons(stop_words=["deep"])) == 3
    assert index.refresh(papers.limit(0), LEX) == 0 and _rows(index.counts()) == []


def test_a_stopped_refresh_leaves_the_old_index(spark, monkeypatch):
    index = TermIndex(spark, new_run_dir(spark, "index"))
    index.refresh(edge_papers(spark), LEX)
    before = _rows(index.counts())
    created = type(spark).createDataFrame

    def stop(self, data, schema=None, *args, **kwargs):  # the last step before the catalog is written
        if str(schema).startswith("version"):
            raise KeyboardInterrupt
        return created(self, data, schema, *args, **kwargs)

    new = edge_papers(spark).withColumn("title", F.lit("other words"))
    monkeypatch.setattr(type(spark), "createDataFrame", stop)
    with pytest.raises(KeyboardInterrupt):
        index.refresh(new, LEX)
    monkeypatch.undo()
    assert _rows(index.counts()) == before
    assert index.refresh(new, LEX) == 4
