"""Queries that look for what nobody asked about: phrases, bursts, turning points and authors.

Each takes (spark, base_dir), reads the whole stored tables of that folder and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslens.functions.lexicons import Lexicons
from corpuslens.operators import authors, bursts, phrases, turning_points
from corpuslens.plans.queries import monthly_series_all_domains
from corpuslens.sources import tables


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, Lexicons]:
    papers = tables.scan_fixed_schema(spark, tables.table_path(base_dir, "papers"))
    return papers, Lexicons.from_tables(stop_words=tables.read_table(spark, base_dir, "stop_words"))


def frequent_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrases of any length that five or more hep-ex abstracts share."""
    return phrases.frequent_phrases(*_inputs(spark, base_dir))


def term_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a word or word pair of hep-ex titles surged."""
    return bursts.term_bursts(*_inputs(spark, base_dir))


def trend_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The straight pieces of every monthly metric of every stored domain."""
    return turning_points.trend_breaks(monthly_series_all_domains(spark, base_dir), ["domain_key", "metric"])


def author_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output, active period, fields and coauthors of every author in the store."""
    return authors.author_profiles(tables.scan_fixed_schema(spark, tables.table_path(base_dir, "papers")))
