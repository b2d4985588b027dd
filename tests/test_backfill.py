"""Stored slices get the papers they lack, once, also after a stopped run."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from corpuslens.plans.backfill import backfill_slices
from corpuslens.session import new_run_dir
from corpuslens.sources import storage

from fixtures import edge_papers


def test_missing_papers_are_added_once(spark):
    requests = spark.createDataFrame(
        [(1, "hep-ex", 2012, 2013, None, True), (2, "math.CO", 2012, 2013, None, False)],
        "request_id long, domain string, start_year int, end_year int, max_per_window int, refresh boolean")
    # Made up: p1 is stored, late1 comes with two titles, an entry has no id, and no slice of math.CO is stored.
    landed = [("hep-ex", "<id>p1</id>"), ("hep-ex", "<id>late1</id>"), ("hep-ex", "<id>late1</id><title>Revised</title>"), ("hep-ex", "<id>late2</id>"),
              ("hep-ex", ""), ("math.CO", "<id>new</id>")]
    entries = spark.createDataFrame(
        [(i, datetime.datetime(2020, 1, 1), 1, d, f"<entry>{x}<published>2012-03-04T00:00:00Z</published></entry>") for i, (d, x) in enumerate(landed)],
        "entry_seq long, landed_at timestamp, request_id long, query_domain string, entry_xml string")
    out, papers = new_run_dir(spark, "backfill"), edge_papers(spark)
    ids = lambda df: sorted((r["domain_key"], r["year"], r["id"]) for r in df.collect())
    want = [("hep_ex", 2012, "late1"), ("hep_ex", 2012, "late1"), ("hep_ex", 2012, "late2")]
    added = backfill_slices(requests, entries, papers, out)
    assert ids(added) == want
    assert sorted(r["month"] for r in spark.read.parquet(f"{out}/empty_months").collect()) == [1, 2, 3, 4, 5, 6, 8, 10, 11, 12]
    assert ids(backfill_slices(requests, entries, papers, out)) == want

    stopped = new_run_dir(spark, "backfill")  # as if only one file had been written
    storage.write_raw_slices(added.where(F.col("id") == "late1"), f"{stopped}/slices")
    assert ids(backfill_slices(requests, entries, papers, stopped)) == want
