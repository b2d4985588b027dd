"""Named reports: errors for unknown inputs, and batch serving equal to one report at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpuslens.functions.lexicons import Lexicons
from corpuslens.plans import reports
from corpuslens.sources import tables

from fixtures import STOP_WORDS, edge_papers


def test_unknown_domain_or_column_is_an_error(spark):
    p = edge_papers(spark)
    lex = Lexicons(stop_words=STOP_WORDS)
    with pytest.raises(ValueError):
        reports.report(p, lex, "papers_per_month", "hep-ph")
    with pytest.raises(ValueError):
        reports.report(p, lex, "word_trends", "hep-ex", column="title")
    with pytest.raises(ValueError):
        reports.report(p, lex, "pie", "cs")


def test_trend_report_lists_terms_not_found(spark):
    p = edge_papers(spark)
    lex = Lexicons(stop_words=STOP_WORDS)
    rows = reports.report(p, lex, "word_trends", "hep-ex", words=["decay", "zzz", "zzz"]).collect()
    assert [tuple(r) for r in rows] == [("decay", "2013", 1, True, 1), ("zzz", None, None, False, None)]


def test_serving_requests_equals_single_reports(spark, sf0001):
    papers = tables.scan_fixed_schema(spark, tables.table_path(sf0001, "papers"))
    lex = Lexicons.from_tables(stop_words=tables.read_table(spark, sf0001, "stop_words"))
    requests = tables.read_table(spark, sf0001, "report_requests")
    served = reports.serve_requests(requests, papers, lex).persist()
    checked = reports.validate_requests(requests).where("valid").join(
        requests.select("request_id", "report", "domain", "words", "bigrams"), "request_id").collect()
    assert served.select("request_id").distinct().count() <= len(checked)
    for req in checked[:12]:
        got = served.where(F.col("request_id") == req["request_id"])
        if req["report"] in reports.SERIES_REPORTS:
            want = reports.series_report(papers, req["report"], req["domain"])
            a = sorted((r["kind"], r["i"], r["period"], round(r["value"] or 0, 6), round(r["fitted"] or 0, 6))
                       for r in got.collect())
            b = sorted((r["kind"], r["i"], r["month"], round(r["value"] or 0, 6), round(r["fitted"] or 0, 6))
                       for r in want.collect())
        elif req["report"] in reports.TOP_REPORTS:
            want = reports.top_report(papers, lex, req["report"], req["domain"], req["top_n_used"])
            a = sorted((r["term"], int(r["value"]), round(r["percent"], 6), r["rank"], r["label"]) for r in got.collect())
            b = sorted((r["term"], r["count"], round(r["percent"], 6), r["rank"], r["label"]) for r in want.collect())
        else:
            want = reports.trend_report(papers, lex, req["report"], req["domain"], req["terms_used"],
                                        req["column_used"])
            a = sorted((r["term"], r["period"], None if r["value"] is None else int(r["value"]), r["found"], r["peak"])
                       for r in got.collect())
            b = sorted((r["term"], r["year"], r["count"], r["found"], r["peak"]) for r in want.collect())
        assert a == b, req["request_id"]


def test_null_and_repeated_terms_are_ignored(spark):
    p = edge_papers(spark)
    lex = Lexicons(stop_words=STOP_WORDS)
    rows = reports.report(p, lex, "word_trends", "hep-ex", words=[None, "decay", "decay"]).collect()
    assert [tuple(r) for r in rows] == [("decay", "2013", 1, True, 1)]
