"""Writing and replacing stored datasets: raw slices, enriched tables, samples, bulk loads.

Every write is a parallel Spark write; nothing is funnelled through one task
unless a file count is asked for. Replacing data relies on Spark's own
overwrite semantics, so a failed job leaves the previous files in place.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.session import session_conf
from corpuslens.sources.tables import RAW_COLUMNS


def write_partitioned_dynamic(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write a Parquet dataset, replacing only the partitions present in ``df``.

    Reruns rewrite the same partitions whole (no doubled rows), partitions that
    ``df`` does not touch stay as they are, and a partition without rows is not
    written at all. Rows are gathered by the partition columns first, so each
    task writes few files; a partition too large for one task is split.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_raw_slices(slices: DataFrame, path: str) -> None:
    """Store raw slice rows as Parquet partitioned by domain_key and year (dynamic overwrite)."""
    write_partitioned_dynamic(slices.select("domain_key", "year", *RAW_COLUMNS), path, ["domain_key", "year"])


def write_parquet_overwrite(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace a path with ``df`` as Parquet; with ``files`` set, write exactly that many files.

    ``repartition(files)`` is used only when a count is asked for, so the default
    write keeps the full parallelism of the job.
    """
    out = df.repartition(int(files)) if files else df
    out.write.mode("overwrite").parquet(path)


def write_year_partitioned(df: DataFrame, path: str, year_column: str = "year") -> None:
    """Replace a path with ``df`` as Parquet partitioned by year; empty years write nothing."""
    df.hint("rebalance", year_column).write.mode("overwrite").partitionBy(year_column).parquet(path)


def replace_domains(df: DataFrame, table: str, domain_column: str = "domain_key",
                    year_column: str = "year", fmt: str = "parquet", options: dict | None = None,
                    domains: list[str] | None = None) -> None:
    """Load ``df`` into a catalog table partitioned by (domain, year), replacing whole domains.

    Every (domain, year) partition in ``df`` is overwritten in one parallel,
    dynamic-overwrite write. Partitions of the same domains that ``df`` no
    longer has (stale years) are then dropped through the catalog, and every
    other domain stays untouched. The table is created on first use, in ``fmt``
    (Parquet by default; ORC and other file formats keep list columns too) with
    any writer ``options``.

    ``domains`` lists the domains to replace, also those without a row in ``df``,
    which then have none in the table. By default they are those of ``df``.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c not in (domain_column, year_column)] + [domain_column, year_column]
    ordered = df.select(*columns)
    if not spark.catalog.tableExists(table):
        (
            ordered.limit(0).write.format(fmt).options(**(options or {}))
            .partitionBy(domain_column, year_column).saveAsTable(table)
        )
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        ordered.hint("rebalance", domain_column, year_column).write.mode("overwrite").insertInto(table)
    written = {
        (r[0], r[1]) for r in ordered.select(domain_column, year_column).distinct().collect()
    }
    stale = []
    for domain in sorted({d for d, _ in written}.union(domains or ())):
        only = f"PARTITION ({domain_column} = '{domain.replace(chr(39), chr(39) * 2)}')"
        for row in spark.sql(f"SHOW PARTITIONS {table} {only}").collect():
            spec = dict((k, unquote(v)) for k, v in (part.split("=", 1) for part in row[0].split("/")))
            if (domain, int(spec[year_column])) not in written:
                stale.append((domain, int(spec[year_column])))
    if stale:
        specs = ", ".join(
            f"PARTITION ({domain_column} = '{d.replace(chr(39), chr(39) * 2)}', {year_column} = {y})" for d, y in stale
        )
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def csv_sample_roundtrip(papers: DataFrame, path: str, n: int = 1000) -> DataFrame:
    """Write the first n rows by id (then domain, title, summary) to CSV and read them back.

    List columns are written as JSON arrays; text is quoted and escaped so line
    breaks, commas and quotes survive. The read infers types. The selection is a
    top-k, so each task keeps at most n candidate rows.
    """
    order = [F.asc("id"), F.asc_nulls_first("harvest_domain"), F.asc_nulls_first("title"),
             F.asc_nulls_first("summary")]
    sample = papers.orderBy(*order).limit(int(n))
    flat = sample.select(
        "title", "summary", "submission_date", "id", F.to_json("author").alias("author"), "primary_category",
        F.to_json("categories").alias("categories"), "harvest_domain",
    )
    (
        flat.write.mode("overwrite")
        .option("header", True).option("quoteAll", True).option("escape", '"').option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    spark = papers.sparkSession
    return (
        spark.read.option("header", True).option("inferSchema", True).option("multiLine", True)
        .option("escape", '"').csv(path)
    )


def bulk_load(spark: SparkSession, pattern: str, table: str, mode: str = "truncate") -> DataFrame:
    """Load the Parquet files matching ``pattern`` into ``table``, truncating or appending.

    Returns one row: loaded (rows read from the files) and total (rows in the
    table afterwards).
    """
    if mode not in ("truncate", "append"):
        raise ValueError(f"mode must be 'truncate' or 'append', got {mode!r}")
    rows = spark.read.parquet(pattern)
    loaded = rows.count()
    write_mode = "overwrite" if mode == "truncate" else "append"
    if spark.catalog.tableExists(table):
        rows.write.mode(write_mode).insertInto(table, overwrite=(mode == "truncate"))
    else:
        rows.write.mode(write_mode).format("parquet").saveAsTable(table)
    total = spark.table(table).count()
    return spark.createDataFrame([(loaded, total)], "loaded bigint, total bigint")


def union_slices(frames) -> DataFrame | None:
    """Concatenate slice frames by column name, keeping duplicates; None when there is no input.

    Frames read separately (one per year, say) line up by name, so a slice
    written with its columns in another order still joins the others. With no
    frames there is nothing to write, and callers skip the write. When the
    slices are files, one multi-path scan (``spark.read.parquet(*paths)``) is
    the cheaper form of the same union.
    """
    frames = [f for f in frames if f is not None]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
