"""Large-store variants against their exact counterparts, within the stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpuslens.functions.columns import domain_key, month_key, space_word_count
from corpuslens.plans import queries
from corpuslens.sources import tables


def test_papers_per_month_approx_within_error(spark, sf001):
    approx = {(r[0], r[1]): r[2] for r in queries.papers_per_month_approx(spark, sf001).collect()}
    papers = tables.read_table(spark, sf001, "papers")
    exact = {(r[0], r[1]): r[2] for r in papers.groupBy(
        domain_key("harvest_domain"), month_key("submission_date")).agg(F.count_distinct("id")).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[k] - v) <= 0.03 * v for k, v in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(approx[k] - v) <= 0.10 * v for k, v in exact.items())


def test_top_words_approx_equals_exact(spark, sf001):
    from corpuslens.functions.lexicons import Lexicons
    from corpuslens.operators import terms

    papers = tables.scan_fixed_schema(spark, tables.table_path(sf001, "papers"))
    lex = Lexicons.from_tables(stop_words=tables.read_table(spark, sf001, "stop_words"))
    exact = [tuple(r) for r in terms.top_words(papers, lex, "cs", "cleaned_summary", 20).collect()]
    assert [tuple(r) for r in queries.top_words_approx(spark, sf001).collect()] == exact


def test_summary_length_quantiles_within_rank_error(spark, sf001):
    got = {r["domain_key"]: r for r in queries.summary_length_quantiles(spark, sf001).collect()}
    papers = tables.read_table(spark, sf001, "papers").where(F.col("summary").isNotNull())
    triples = papers.select(domain_key("harvest_domain").alias("k"), "id", "submission_date", "summary").distinct()
    lengths = {}
    for r in triples.select("k", space_word_count("summary").alias("w")).collect():
        lengths.setdefault(r["k"], []).append(r["w"])
    for k, ws in lengths.items():
        assert got[k]["n"] == len(ws)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[k][col]
            assert v in ws
            assert sum(w <= v for w in ws) / len(ws) >= q - 0.01
            assert sum(w < v for w in ws) / len(ws) <= q + 0.01
