"""Jobs keep whole tables whole: several files, empty reloads, odd text, all terms."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from corpuslens.functions.lexicons import Lexicons
from corpuslens.operators import emergence, metrics
from corpuslens.plans import jobs
from corpuslens.sources import feed, tables
from tests.fixtures import SENTIMENT, STOP_WORDS, edge_papers

LEX = Lexicons(stop_words=STOP_WORDS, sentiment={w: (p, i, m) for w, p, i, m in SENTIMENT})
GOOD = "<entry><id>a</id><published>2020-01-02T03:04:05Z</published></entry>"  # made up for the tests


@pytest.mark.parametrize("run", [jobs.run_feed_stream_ingest, jobs.run_stream_word_trend, jobs.run_stream_papers_per_month])
def test_streams_read_a_table_of_several_files(spark, sf0001, run):
    base = tempfile.mkdtemp(prefix="several-files-")
    for name in ("feed_entries", "stop_words"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(os.path.join(base, f"{name}.parquet"))
    one, several = run(spark, sf0001), run(spark, base)
    assert several.count() == one.count() > 0
    keys = [c for c in one.columns if c not in ("entry_seq", "landed_at")]
    assert one.select(keys).exceptAll(several.select(keys)).isEmpty()


def test_reload_without_rows_leaves_no_row_of_the_domain(spark):
    table = jobs.new_table_name("reload")
    before = jobs.enrich_and_load(edge_papers(spark), LEX, table).groupBy("domain_key").count().collect()
    after = jobs.replace_domain_table(edge_papers(spark), LEX, table, "hep-ex", 2090).groupBy("domain_key").count().collect()
    assert sorted(map(tuple, after)) == sorted(tuple(r) for r in before if r["domain_key"] != "hep_ex")


def test_csv_keeps_spaces_at_the_ends_of_text(spark, sf001):
    papers = tables.scan_fixed_schema(spark, tables.table_path(sf001, "papers"))
    back = jobs.run_csv_sample_roundtrip(spark, sf001)
    order = ["id", "harvest_domain", F.asc_nulls_first("title"), F.asc_nulls_first("summary")]
    want = papers.orderBy(*order).limit(1000).withColumns({c: F.to_json(c) for c in ("author", "categories")})
    rows = lambda df: sorted(tuple(str(v or "") for v in r) for r in df.select(*back.columns).collect())
    assert rows(back) == rows(want)


@pytest.mark.parametrize(
    "xml, reason",
    [
        (GOOD, None),
        (f"\n{GOOD}\n", None),
        (GOOD.replace("</entry>", "</entry >"), None),
        (GOOD.replace("<entry>", '<a:entry xmlns:a="u">').replace("</entry>", "</a:entry>"), None),
        (GOOD.replace("entry>", "item>"), None),
        (GOOD + GOOD, "malformed"),
        (GOOD + "<x/>", "malformed"),
        ("<x/>" + GOOD, "malformed"),
        (GOOD + "</landed><landed>", "malformed"),
        (GOOD + " more", "malformed"),
        (GOOD[:40], "malformed"),
        ("", "malformed"),
    ],
)
def test_an_entry_is_one_well_formed_element(spark, xml, reason):
    entries = spark.createDataFrame([(1, xml)], "entry_seq long, entry_xml string")
    assert feed.parse_entries(entries).first()["reason"] == reason


def test_every_author_name_counts_in_document_order(spark):
    # Made up for the test: two names in one author, an author without a name.
    names = "<author><name>A</name><name>B</name></author><author><x/></author><author><name>C</name></author>"
    xml = [GOOD.replace("</entry>", names + "</entry>"), GOOD.replace("</entry>", names + "</entry>").replace("entry>", "item>"), GOOD]
    columns = "entry_seq long, entry_xml string, query_domain string, landed_at timestamp"
    entries = spark.createDataFrame([(i, x, "cs.AI", None) for i, x in enumerate(xml)], columns)
    found = {r["entry_seq"]: r["author"] for r in feed.feed_to_papers(entries).collect()}
    assert found == {0: ["A", "B", "C"], 1: ["A", "B", "C"], 2: []}


def test_column_measures_agree_with_the_single_measures(spark, sf001):
    papers = tables.scan_fixed_schema(spark, tables.table_path(sf001, "papers"))
    both = metrics.column_measures_per_month(papers, "hep-ex", "id", "author").collect()
    ids = {r["month"]: r["value"] for r in metrics.papers_per_month(papers).collect()}
    authors = {r["month"]: r["value"] for r in metrics.avg_authors_per_month(papers).collect()}
    assert {r["month"]: r["distinct_values"] for r in both} == ids
    assert {r["month"]: r["avg_length"] for r in both} == pytest.approx(authors)


def test_column_measures_take_cleaned_lists(spark):
    rows = [("a", "The great Higgs boson", date(2020, 1, 5)), ("a", "The great Higgs boson", date(2020, 1, 5)), ("b", None, date(2020, 1, 9)),
            ("c", "boson", date(2020, 2, 1))]
    papers = spark.createDataFrame([(t, d, i, "hep-ex") for i, t, d in rows], "title string, submission_date date, id string, harvest_domain string")
    lex = Lexicons(stop_words=frozenset({"the"}))
    found = metrics.column_measures_per_month(papers, "hep-ex", "id", "cleaned_title", lex).collect()
    assert [tuple(r) for r in found] == [("2020-01", 2, 1.5), ("2020-02", 1, 1.0)]
    for columns in (("id", "title"), ("id", "missing"), ("cleaned_title", "cleaned_title")):
        with pytest.raises(ValueError):
            metrics.column_measures_per_month(papers, "hep-ex", *columns, lex)


def test_surges_and_spread_on_a_small_store(spark):
    surges = {r["term"]: r for r in emergence.term_surges(edge_papers(spark), LEX, "hep-ex").collect()}
    # 2012 has three papers and no year before it; 2013 has one.
    assert set(r["year"] for r in surges.values()) == {2013}
    assert surges["searches"]["gain"] == pytest.approx(1.0) and "higgs" not in surges
    spread = {(r["term"], r["domain_key"]): (r["position"], r["papers"]) for r in emergence.term_spread(edge_papers(spark), LEX).collect()}
    assert spread["machine learning", "cs_AI"] == spread["machine learning", "cs_LG"] == (1, 1)


def test_union_replaces_harvested_slices_whole(spark):
    harvested = spark.createDataFrame(
        [("new", "hep_ex", 2012), ("new", "cs_AI", 2030)], "title string, domain_key string, year int"
    ).select("*", *(F.lit(None).cast(edge_papers(spark).schema[c].dataType).alias(c) for c in tables.RAW_COLUMNS if c != "title"))
    joined = jobs.union_slices(edge_papers(spark), harvested)
    got = sorted((r["domain_key"], r["year"], r["title"] == "new") for r in joined.collect())
    assert got == [("cs_AI", 2013, False), ("cs_AI", 2030, True), ("cs_LG", 2013, False), ("cs_LG", 2013, False),
                   ("hep_ex", 2012, True), ("hep_ex", 2013, False)]
