"""The whole load from landed feed entries to the enriched table, which can be stopped and restarted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.columns import domain_key_value
from corpuslens.functions.lexicons import Lexicons
from corpuslens.plans import jobs
from corpuslens.session import new_run_dir
from corpuslens.sources import storage, tables
from corpuslens.sources.feed import parse_entries, rejected_entries

#: Domains that are loaded, and logged as finished, together.
DOMAINS_AT_ONCE = 200
LOG_SCHEMA = "step string, domain_key string, year int, papers long"


class LoadLog:
    """What a load has finished so far, kept beside its data so that a restart can go on from there."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def rows(self) -> DataFrame:
        """``step`` ('harvest' or 'load'), ``domain_key``, ``year`` and ``papers`` of every finished slice."""
        return tables.read_stored(self.spark, self.path, LOG_SCHEMA)

    def add(self, step: str, slices: DataFrame) -> None:
        """Log slices (``domain_key, year, papers``) in one file, so that all of them count or none."""
        slices.select(F.lit(step).alias("step"), "domain_key", "year", "papers").coalesce(1).write.mode("append").parquet(self.path)

    def domains(self, step: str) -> set[str]:
        return {r[0] for r in self.rows().where(F.col("step") == step).select("domain_key").distinct().collect()}


def _sizes(slices: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Papers per slice, and a row without a year for each domain that has none."""
    spark = slices.sparkSession
    asked = spark.createDataFrame([(d,) for d in domains], "domain_key string")
    counted = slices.groupBy("domain_key", "year").agg(F.count("*").alias("papers"))
    return asked.join(counted, "domain_key", "left").select("domain_key", "year", F.coalesce("papers", F.lit(0)).cast("long").alias("papers"))


def harvest_and_load(requests: DataFrame, entries: DataFrame, papers: DataFrame, lex: Lexicons, table: str, work_dir: str,
                     domains: Sequence[str] | None = None, domains_at_once: int = DOMAINS_AT_ONCE) -> DataFrame:
    """Bring the enriched table up to date: harvest, join with the stored slices, clean, score and load.

    ``papers`` holds the stored slices. Slices that are missing or that a request asks to
    refresh are harvested from the landed ``entries``; entries that cannot become
    papers go to ``work_dir/rejects``. Each of ``domains`` (by default every domain that
    has slices or is in the table) is then replaced whole in ``table``, which is
    partitioned by ``domain_key`` and ``year``; a domain without slices becomes empty
    and other domains stay as they are. Returns the table.

    ``work_dir`` belongs to one load. Its log names every finished slice; a load that
    is started again with the same ``work_dir`` reads the log first and goes on
    with what is missing, so a stop at any point neither loses nor doubles rows.
    """
    spark = papers.sparkSession
    log = LoadLog(spark, f"{work_dir}/log")
    harvested = f"{work_dir}/slices"
    if not log.rows().where("step = 'harvest'").limit(1).count():
        parsed = parse_entries(entries, stage=True)
        rejected_entries(parsed).write.mode("overwrite").parquet(f"{work_dir}/rejects")
        found = jobs.incremental_harvest(requests, entries, papers, harvested, parsed)
        sizes = found.groupBy("domain_key", "year").agg(F.count("*").alias("papers"))
        done = spark.createDataFrame([(None, None, 0)], "domain_key string, year int, papers long")
        log.add("harvest", done.unionByName(sizes))

    new = tables.read_stored(spark, harvested, jobs.SLICE_SCHEMA)
    slices = jobs.union_slices(papers, new)
    if domains is None:
        chosen = {r[0] for r in slices.select("domain_key").distinct().collect()}
        if spark.catalog.tableExists(table):
            chosen |= {r[0] for r in spark.table(table).select("domain_key").distinct().collect()}
    else:
        chosen = {domain_key_value(d) for d in domains}
    missing = sorted(chosen - log.domains("load"))
    for at in range(0, max(len(missing), 1), domains_at_once):  # once without domains too, which creates the table
        some = missing[at : at + domains_at_once]
        rows = slices.where(F.col("domain_key").isin(some))
        storage.replace_domains(jobs.enrich(rows, lex, domain_source="domain_key"), table, domains=some)
        log.add("load", _sizes(rows, some))
    return jobs.read_enriched_table(spark, table)


def run_harvest_and_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole load into a new table, from the landed entries and stored slices of a folder."""
    read = {n: tables.read_table(spark, base_dir, n) for n in ("harvest_requests", "feed_entries", "stop_words", "sentiment_lexicon")}
    lex = Lexicons.from_tables(read["stop_words"], None, None, read["sentiment_lexicon"])
    papers = tables.scan_fixed_schema(spark, tables.table_path(base_dir, "papers"))
    return harvest_and_load(read["harvest_requests"], read["feed_entries"], papers, lex,
                            jobs.new_table_name("harvested"), new_run_dir(spark, "harvest-load"))
