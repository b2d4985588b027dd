"""Completing stored slices that a failed month or late entries left partial."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.columns import domain_key
from corpuslens.plans.jobs import SLICE_SCHEMA
from corpuslens.session import new_run_dir
from corpuslens.sources import harvest, tables

SLICE = ["domain_key", "year"]


def missing_papers(requests: DataFrame, entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Harvested papers of stored slices whose id no row of their slice has.

    ``stored`` has ``domain_key``, ``year`` and ``id``. Papers without an id can't be told from
    stored ones and are left out; slices that aren't stored at all are not looked at.
    """
    found = harvest.harvest_slices(requests, entries).where("id IS NOT NULL")
    return found.join(stored.select(*SLICE).distinct(), SLICE, "left_semi").join(stored.select(*SLICE, "id"), [*SLICE, "id"], "left_anti")


def backfill_slices(requests: DataFrame, entries: DataFrame, papers: DataFrame, out_dir: str) -> DataFrame:
    """Add the papers that stored slices lack, without fetching whole slices again.

    The additions are appended below ``out_dir/slices``, which belongs to the store: what earlier
    runs added counts as stored. ``out_dir/empty_months`` lists the months of each touched
    slice for which ``papers`` had no row. Rows that share an id are written in
    one file, so a run that stopped while writing can be started again without losing
    or doubling any. Returns all additions.
    """
    spark = papers.sparkSession
    store = papers.select(domain_key("harvest_domain").alias("domain_key"), F.year("submission_date").cast("int").alias("year"), "id", "submission_date")
    added = tables.read_stored(spark, f"{out_dir}/slices", SLICE_SCHEMA)
    missing = missing_papers(requests, entries, store.select(*SLICE, "id").unionByName(added.select(*SLICE, "id")))
    together = missing.repartition(*SLICE, F.pmod(F.xxhash64("id"), F.lit(16)))
    together.write.mode("append").partitionBy(*SLICE).parquet(f"{out_dir}/slices")

    added = tables.read_stored(spark, f"{out_dir}/slices", SLICE_SCHEMA).select(*harvest.SLICE_COLUMNS)
    months = added.select(*SLICE).distinct().withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    filled = store.select(*SLICE, F.month("submission_date").alias("month")).distinct()
    months.join(filled, [*SLICE, "month"], "left_anti").write.mode("overwrite").parquet(f"{out_dir}/empty_months")
    return added


def run_backfill_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The harvested papers that the stored slices of a folder lack."""
    papers = tables.scan_fixed_schema(spark, tables.table_path(base_dir, "papers"))
    read = [tables.read_table(spark, base_dir, name) for name in ("harvest_requests", "feed_entries")]
    return backfill_slices(*read, papers, new_run_dir(spark, "backfill"))
