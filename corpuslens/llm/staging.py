"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corpuslens.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts the lineage, so the work survives lost executors and is done once
    however often the result is read. Spark also knows the size of what it
    reads back, so it broadcasts the table in a join only while it is small.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
