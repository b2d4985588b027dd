"""Writes and round trips, whole-domain replacement, and stream restarts without loss or doubling."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from corpuslens.functions.lexicons import Lexicons
from corpuslens.plans import jobs
from corpuslens.sources import feed, storage, tables
from corpuslens.streaming import feeds

from fixtures import SENTIMENT, STOP_WORDS, edge_papers

LEX = Lexicons(stop_words=STOP_WORDS, sentiment={w: (p, i, m) for w, p, i, m in SENTIMENT})


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="corpuslens-test-")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replace_domains_keeps_other_domains_and_drops_stale_years(spark):
    papers = edge_papers(spark)
    table = jobs.new_table_name("t")
    loaded = jobs.enrich_and_load(papers, LEX, table)
    assert loaded.count() == 7
    before_cs = rows_of(loaded.where(F.col("domain_key") != "hep_ex"))
    after = jobs.replace_domain_table(papers, LEX, table, "hep-ex", 2013)
    assert rows_of(after.where(F.col("domain_key") != "hep_ex")) == before_cs
    hep = after.where(F.col("domain_key") == "hep_ex").collect()
    assert [r["id"] for r in hep] == ["p4"] and hep[0]["cleaned_title"] == ["stateoftheart", "decay", "searches",
                                                                            "tev"]
    again = jobs.enrich_and_load(papers, LEX, table)
    assert again.count() == 7


def test_enriched_rows_keep_lists_and_scores(spark):
    enriched = {r["id"] + r["domain_key"]: r for r in jobs.enrich(edge_papers(spark), LEX).collect()}
    assert enriched["p6cs_LG"]["sentiment_summary"] == pytest_approx(0.91)
    assert enriched["p4hep_ex"]["cleaned_summary"] == [] and enriched["p4hep_ex"]["sentiment_summary"] == 0.0
    assert enriched["p3hep_ex"]["year"] == 2012


def pytest_approx(v):
    import pytest

    return pytest.approx(v, abs=1e-6)


def test_parquet_overwrite_replaces_old_content_and_honours_file_count(spark):
    path = os.path.join(fresh_dir(), "data")
    spark.range(5).write.parquet(path)
    enriched = jobs.enrich(edge_papers(spark), LEX)
    back = jobs.write_parquet_overwrite(enriched, path, files=1)
    assert rows_of(back) == rows_of(enriched)
    assert len(glob.glob(os.path.join(path, "*.parquet"))) == 1


def test_year_partitions_hold_only_their_year(spark):
    path = os.path.join(fresh_dir(), "years")
    enriched = jobs.enrich(edge_papers(spark), LEX)
    back = jobs.write_year_partitioned(enriched, path, "hep-ex")
    assert back.count() == 4
    for part in glob.glob(os.path.join(path, "year=*")):
        year = int(part.rsplit("=", 1)[1])
        for f in glob.glob(os.path.join(part, "*.parquet")):
            dates = pq.read_table(f).column("submission_date").to_pylist()
            assert all(d.year == year for d in dates)
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "year=*"))) == ["year=2012", "year=2013"]


def test_csv_round_trip_keeps_values(spark, sf001):
    papers = tables.scan_fixed_schema(spark, tables.table_path(sf001, "papers"))
    back = jobs.csv_sample_roundtrip(papers, os.path.join(fresh_dir(), "csv"), 50)
    assert back.count() == 50
    original = papers.orderBy("id", F.asc_nulls_first("harvest_domain"), F.asc_nulls_first("title"),
                              F.asc_nulls_first("summary")).limit(50)
    want = sorted((r["id"], r["submission_date"], r["title"] or None, F"{r['author']}") for r in original.collect())
    got = sorted((r["id"], r["submission_date"], r["title"] or None, F"{r['author']}") for r in back.collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]


def test_bulk_load_truncate_and_append(spark, sf001):
    table = jobs.new_table_name("bulk")
    first = jobs.run_bulk_load(spark, sf001, table, "truncate").first()
    n = tables.read_table(spark, sf001, "papers").count()
    assert tuple(first) == (n, n)
    assert tuple(jobs.run_bulk_load(spark, sf001, table, "append").first()) == (n, 2 * n)
    assert tuple(jobs.run_bulk_load(spark, sf001, table, "truncate").first()) == (n, n)


def test_incremental_harvest_second_run_outputs_only_refreshed_slices(spark, sf001):
    requests = tables.read_table(spark, sf001, "harvest_requests")
    entries = tables.read_table(spark, sf001, "feed_entries")
    stored = tables.read_table(spark, sf001, "papers")
    first = jobs.incremental_harvest(requests, entries, stored)
    as_store = first.withColumn("harvest_domain", F.col("domain_key"))
    grown = stored.select(*tables.RAW_COLUMNS, "harvest_domain").unionByName(
        as_store.select(*tables.RAW_COLUMNS, "harvest_domain"))
    second = jobs.incremental_harvest(requests, entries, grown)
    refreshed_keys = {(r["domain_key"], r["year"]) for r in second.select("domain_key", "year").distinct().collect()}
    windows = requests.where("refresh")
    assert rows_of(second) == rows_of(first.join(
        spark.createDataFrame(sorted(refreshed_keys) or [("", 0)], "domain_key string, year int"),
        ["domain_key", "year"], "left_semi").select(*second.columns))
    assert windows.count() > 0


def split_feed(spark, sf001, parts: int) -> str:
    """Copy the landed entries into several files in landing order, as they would arrive."""
    src = fresh_dir()
    entries = tables.read_table(spark, sf001, "feed_entries").orderBy("landed_at", "entry_seq").collect()
    size = (len(entries) + parts - 1) // parts
    schema = tables.read_table(spark, sf001, "feed_entries").schema
    for i in range(parts):
        chunk = entries[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(src, f"part{i:02d}"))
    return src


def expected_ingest(spark, sf001):
    entries = tables.read_table(spark, sf001, "feed_entries")
    accepted = feed.feed_to_papers(entries)
    from pyspark.sql import Window

    w = Window.partitionBy("query_domain", "entry_xml").orderBy("landed_at", "entry_seq")
    firsts = entries.withColumn("r", F.row_number().over(w)).where("r = 1").select("entry_seq")
    return accepted.join(firsts, "entry_seq", "left_semi")


def test_stream_ingest_survives_a_restart(spark, sf001):
    src = split_feed(spark, sf001, 4)
    out, ck = fresh_dir(), os.path.join(fresh_dir(), "ck")
    moved = fresh_dir()
    # First run sees only the first two files; the others land later.
    for name in ("part02", "part03"):
        os.rename(os.path.join(src, name), os.path.join(moved, name))
    feeds.feed_stream_ingest(spark, f"{src}/*", out, ck, max_files_per_trigger=1)
    for name in ("part02", "part03"):
        os.rename(os.path.join(moved, name), os.path.join(src, name))
    got = feeds.feed_stream_ingest(spark, f"{src}/*", out, ck, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(expected_ingest(spark, sf001))
    rejects = feeds.read_stream_rejects(spark, out)
    assert rejects.count() == feed.feed_rejects(tables.read_table(spark, sf001, "feed_entries")).count()


def test_stream_counts_equal_batch_counts(spark, sf001):
    src = split_feed(spark, sf001, 3)
    got = feeds.stream_papers_per_month(spark, f"{src}/*", fresh_dir(), os.path.join(fresh_dir(), "ck"),
                                        max_files_per_trigger=1)
    from corpuslens.functions.columns import domain_key, month_key

    accepted = feed.feed_to_papers(tables.read_table(spark, sf001, "feed_entries"))
    want = accepted.groupBy(domain_key("query_domain").alias("domain_key"),
                            month_key("submission_date").alias("month")).agg(F.count_distinct("id").alias("papers"))
    assert rows_of(got) == rows_of(want.where("papers > 0"))


def test_harvest_rerun_rewrites_the_same_slices_and_keeps_other_domains(spark, sf001):
    out = fresh_dir()
    requests = tables.read_table(spark, sf001, "harvest_requests")
    entries = tables.read_table(spark, sf001, "feed_entries")
    # A slice of a made-up domain that the harvest must leave alone.
    other = spark.createDataFrame(
        [("zz_other", 1999, "t", "s", None, "x", [], "zz.other", ["zz.other"])],
        "domain_key string, year int, title string, summary string, submission_date date, id string, "
        "author array<string>, primary_category string, categories array<string>")
    storage.write_raw_slices(other, f"{out}/slices")
    first = rows_of(jobs.harvest_raw_slices(requests, entries, out))
    second = jobs.harvest_raw_slices(requests, entries, out)
    assert rows_of(second) == first
    assert second.where(F.col("domain_key") == "zz_other").count() == 1
    assert len(first) - 1 == jobs.harvest.harvest_slices(requests, entries).count()


def test_queries_read_the_enriched_table_like_the_raw_store(spark, sf001):
    from corpuslens.operators import metrics, terms

    papers = tables.scan_fixed_schema(spark, tables.table_path(sf001, "papers"))
    lex = Lexicons.from_tables(stop_words=tables.read_table(spark, sf001, "stop_words"),
                               sentiment_lexicon=tables.read_table(spark, sf001, "sentiment_lexicon"))
    table = jobs.new_table_name("enriched")
    enriched = jobs.enrich_and_load(papers, lex, table)
    for domain in ("cs", "hep-ex"):
        assert rows_of(terms.top_words(enriched, lex, domain, "cleaned_summary", 20)) == rows_of(
            terms.top_words(papers, lex, domain, "cleaned_summary", 20))
        assert rows_of(metrics.avg_authors_per_month(enriched, domain)) == rows_of(
            metrics.avg_authors_per_month(papers, domain))
    stored = spark.table(table)
    plan = terms.top_words(stored, lex, "cs", "cleaned_title", 20)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "StartsWith(domain_key" in plan


def test_whole_domain_replacement_in_orc_keeps_lists(spark):
    papers = edge_papers(spark)
    table = jobs.new_table_name("orc")
    storage.replace_domains(jobs.enrich(papers, LEX), table, fmt="orc")
    got = spark.table(table).where(F.col("id") == "p4").first()
    assert got["cleaned_title"] == ["stateoftheart", "decay", "searches", "tev"] and got["author"] is None


def test_stream_load_and_word_counts_survive_a_restart(spark, sf001):
    from corpuslens.functions.columns import domain_key, year_key
    from corpuslens.functions.text import clean_tokens

    src = split_feed(spark, sf001, 3)
    moved = fresh_dir()
    os.rename(os.path.join(src, "part02"), os.path.join(moved, "part02"))
    lex = Lexicons.from_tables(stop_words=tables.read_table(spark, sf001, "stop_words"),
                               sentiment_lexicon=tables.read_table(spark, sf001, "sentiment_lexicon"))
    out, ck = fresh_dir(), os.path.join(fresh_dir(), "ck")
    wout, wck = fresh_dir(), os.path.join(fresh_dir(), "ck")
    words = ["collision", "decay", "search"]
    feeds.stream_enrich_and_load(spark, f"{src}/*", lex, out, ck, max_files_per_trigger=1)
    feeds.stream_word_trend(spark, f"{src}/*", lex, words, wout, wck, max_files_per_trigger=1)
    os.rename(os.path.join(moved, "part02"), os.path.join(src, "part02"))
    table = feeds.stream_enrich_and_load(spark, f"{src}/*", lex, out, ck, max_files_per_trigger=1)
    counts = feeds.stream_word_trend(spark, f"{src}/*", lex, words, wout, wck, max_files_per_trigger=1)

    want = expected_ingest(spark, sf001)
    assert table.count() == want.count()
    assert rows_of(table.select("id", "submission_date", "title")) == rows_of(
        want.select("id", "submission_date", "title"))
    tokens = want.select(domain_key("query_domain").alias("domain_key"), year_key("submission_date").alias("year"),
                         "id", F.explode(F.array_intersect(clean_tokens(F.col("title"), lex.stop_words),
                                                           F.array(*[F.lit(w) for w in words]))).alias("word"))
    batch = tokens.groupBy("domain_key", "year", "word").agg(F.count_distinct("id").alias("count"))
    assert rows_of(counts) == rows_of(batch)


def test_stream_load_writes_one_file_for_each_domain_and_year_of_a_batch(spark, sf001):
    lex = Lexicons.from_tables(stop_words=tables.read_table(spark, sf001, "stop_words"),
                               sentiment_lexicon=tables.read_table(spark, sf001, "sentiment_lexicon"))
    entries = tables.read_table(spark, sf001, "feed_entries").limit(200).repartition(4)
    out = fresh_dir()
    feeds.enrich_batch(entries, 0, out, lex)
    table = feeds.read_enriched_stream_table(spark, out)
    parts = table.select("domain_key", "year").distinct().count()
    assert 1 < parts < table.count() and table.select(F.input_file_name()).distinct().count() == parts


def test_slice_store_scan_skips_years_never_stored(spark):
    root = os.path.join(fresh_dir(), "slices")
    rows = jobs.enrich(edge_papers(spark), LEX).select("domain_key", "year", *tables.RAW_COLUMNS)
    storage.write_raw_slices(rows, root)
    got = tables.scan_slice_store(spark, root, ["hep-ex", "cs.LG", "no.such"], 2000, 2013)
    assert sorted(r["id"] for r in got.collect()) == ["p1", "p2", "p3"]
    assert tables.scan_slice_store(spark, root, ["no.such"], 2000, 2025).count() == 0
    assert tables.scan_slice_store(spark, root, ["cs.LG"], 2013, 2014).count() == 2


def test_load_domains_from_a_slice_store(spark):
    root = os.path.join(fresh_dir(), "slices")
    rows = jobs.enrich(edge_papers(spark), LEX).select("domain_key", "year", *tables.RAW_COLUMNS)
    storage.write_raw_slices(rows, root)
    table = jobs.new_table_name("load")
    got = jobs.load_domains(spark, root, ["hep-ex", "cs.LG"], 2000, 2025, LEX, table)
    assert sorted((r["domain_key"], r["id"]) for r in got.collect()) == [
        ("cs_LG", "p5"), ("cs_LG", "p6"), ("hep_ex", "p1"), ("hep_ex", "p2"), ("hep_ex", "p3"), ("hep_ex", "p4")]
    again = jobs.load_domains(spark, root, ["hep-ex"], 2013, 2025, LEX, table)
    assert sorted((r["domain_key"], r["id"]) for r in again.collect()) == [
        ("cs_LG", "p5"), ("cs_LG", "p6"), ("hep_ex", "p4")]
