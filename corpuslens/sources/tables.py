"""Reading stored tables: declared schemas, scans and the domain-family selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from corpuslens.functions.columns import domain_key, domain_key_value, raw_prefix_for_key
from corpuslens.session import default_parallelism

# The seven raw columns of a stored paper, in order.
RAW_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("submission_date", T.DateType()),
    T.StructField("id", T.StringType()),
    T.StructField("author", T.ArrayType(T.StringType())),
    T.StructField("primary_category", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
]
RAW_COLUMNS = [f.name for f in RAW_FIELDS]
RAW_SCHEMA = T.StructType(RAW_FIELDS)

# Stored raw slices carry the category they were harvested for.
STORED_SCHEMA = T.StructType(RAW_FIELDS + [T.StructField("harvest_domain", T.StringType())])

ENRICHED_FIELDS = RAW_FIELDS + [
    T.StructField("cleaned_title", T.ArrayType(T.StringType())),
    T.StructField("cleaned_summary", T.ArrayType(T.StringType())),
    T.StructField("sentiment_title", T.FloatType()),
    T.StructField("sentiment_summary", T.FloatType()),
    T.StructField("domain_key", T.StringType()),
    T.StructField("year", T.IntegerType()),
]
ENRICHED_COLUMNS = [f.name for f in ENRICHED_FIELDS]
ENRICHED_SCHEMA = T.StructType(ENRICHED_FIELDS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table stored as ``<base_dir>/<name>.parquet``, with the file's own schema."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_fixed_schema(spark: SparkSession, path: str, schema: T.StructType = STORED_SCHEMA) -> DataFrame:
    """Read stored slices with the declared schema rather than the file's own.

    A declared column that a file lacks reads as null instead of failing, and the
    columns come out in declared order and types.
    """
    return spark.read.schema(schema).parquet(path)


def scan_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read stored slices with the schema stored in the files."""
    return spark.read.parquet(path)


def with_domain_key(df: DataFrame, source: str = "harvest_domain") -> DataFrame:
    return df.withColumn("domain_key", domain_key(source))


def key_prefix_filter(key: str, source: str = "harvest_domain") -> Column:
    """Rows whose key(source) starts with ``key``: a pushable raw prefix, then the exact test."""
    raw = raw_prefix_for_key(key)
    exact = domain_key(source).startswith(key)
    return (F.col(source).startswith(raw) & exact) if raw else exact


def key_equals_filter(key: str, source: str = "harvest_domain") -> Column:
    """Rows whose key(source) equals ``key`` exactly."""
    raw = raw_prefix_for_key(key)
    exact = domain_key(source) == F.lit(key)
    return (F.col(source).startswith(raw) & exact) if raw else exact


def _has_stored_key(papers: DataFrame) -> bool:
    return "domain_key" in papers.columns and "harvest_domain" not in papers.columns


def domain_prefix_rows(papers: DataFrame, domain: str) -> DataFrame:
    """The rows of a domain family: every row whose key starts with key(domain).

    It is a plain, case-sensitive string prefix ('_' is no wildcard), so 'cs'
    covers cs.AI and cs.LG, and a paper listed in two matching slices appears
    twice. Adds ``domain_key``. On the enriched table, which stores
    ``domain_key`` as a partition column, the prefix test prunes partitions.
    """
    key = domain_key_value(domain)
    if _has_stored_key(papers):
        return papers.where(F.col("domain_key").startswith(key))
    return with_domain_key(papers.where(key_prefix_filter(key)))


def domain_exact_rows(papers: DataFrame, domain: str) -> DataFrame:
    """The rows of one exact domain slice (key equality, not prefix). Adds ``domain_key``."""
    key = domain_key_value(domain)
    if _has_stored_key(papers):
        return papers.where(F.col("domain_key") == F.lit(key))
    return with_domain_key(papers.where(key_equals_filter(key)))


def scan_available_years(papers: DataFrame, domains: Sequence[str], start_year: int, end_year: int) -> DataFrame:
    """Stored rows of chosen categories over [start_year, end_year), skipping absent years.

    One scan with a pushed filter on the category and the date range; a year or
    domain without rows simply contributes nothing.
    """
    lo = F.make_date(F.lit(start_year), F.lit(1), F.lit(1))
    hi = F.make_date(F.lit(end_year), F.lit(1), F.lit(1))
    rows = papers.where(
        F.col("harvest_domain").isin(list(domains)) & (F.col("submission_date") >= lo) & (F.col("submission_date") < hi)
    )
    return rows.select(*RAW_COLUMNS, domain_key("harvest_domain").alias("domain_key"),
                       F.year("submission_date").alias("year"))


def spread_for_cpu(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Spread a narrow scan over the cluster before CPU-heavy text work.

    A large store already splits into many scan tasks, and then nothing is added.
    A scan with fewer tasks than the cluster has cores (a single-row-group file,
    say) is round-robin repartitioned so the tokenizing runs in parallel.
    """
    if df.isStreaming:
        return df
    spark = spark or df.sparkSession
    cores = default_parallelism(spark)
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing is stored at the path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """What a job has stored at a path so far, read with the declared schema; no rows before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return spark.createDataFrame([], schema)
        raise


def scan_slice_store(spark: SparkSession, root: str, domains: Sequence[str], start_year: int, end_year: int,
                     schema: T.StructType | None = None) -> DataFrame:
    """Read the stored slices of chosen domains over [start_year, end_year) from a partitioned store.

    ``root`` is a dataset partitioned by domain_key and year (as the harvest
    writes it). Only the wanted partition folders are listed, through one brace
    glob; alternatives that do not exist (years or domains never harvested) are
    skipped without error, and when nothing matches the result is empty.
    """
    keys = sorted({domain_key_value(d) for d in domains})
    years = list(range(int(start_year), int(end_year)))
    schema = schema or T.StructType(RAW_FIELDS + [T.StructField("domain_key", T.StringType()),
                                                  T.StructField("year", T.IntegerType())])
    if not keys or not years:
        return spark.createDataFrame([], schema)
    pattern = f"{root.rstrip('/')}/domain_key={{{','.join(keys)}}}/year={{{','.join(map(str, years))}}}"
    try:
        df = spark.read.schema(schema).option("basePath", root).parquet(pattern)
    except AnalysisException as error:
        if is_missing_path(error):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[f.name for f in schema.fields])
