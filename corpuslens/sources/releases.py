"""Tables that readers always see whole: new rows are written beside the old ones and shown in one step.

A reader sees the old release until the new one is complete, and a stopped run
leaves the old release as it was. Files of earlier releases stay for readers that
still use them. A name has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(df: DataFrame, name: str, key: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as the new release of ``name`` and return it as readers see it.

    Raises ValueError, and leaves the old release in place, if a value of ``key`` repeats.
    """
    spark = df.sparkSession
    release = f"{name}_release_{uuid.uuid4().hex}"
    df.write.format("parquet").saveAsTable(release)
    if key:
        repeated = spark.table(release).groupBy(*key).agg(F.count("*").alias("rows")).where("rows > 1").first()
        if repeated:
            raise ValueError(f"{name} isn't published: {repeated.asDict()}")
    # Altering a view is one change in the catalog; CREATE OR REPLACE drops it first.
    verb = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{verb} VIEW {name} AS SELECT * FROM {release}")
    return spark.table(name)


def publish_domains(df: DataFrame, name: str, domains: Sequence[str]) -> DataFrame:
    """Replace whole domains of ``name`` with their rows in ``df``, all of them at the same moment.

    ``df`` has ``domain_key`` and ``year``, by which its rows are stored. A domain without
    rows becomes empty; other domains are neither read nor written. A list beside the
    rows names the valid release of each domain. Each change adds a version of it in
    one file, and ``name`` is a view that reads what the newest version names.
    """
    spark = df.sparkSession
    rows, valid, release = f"{name}_rows", f"{name}_valid", uuid.uuid4().hex
    replaced = F.col("domain_key").isin(sorted(set(domains)))
    columns = [c for c in df.columns if c not in ("domain_key", "year")]
    new = df.where(replaced).select(*columns, F.lit(release).alias("release"), "domain_key", "year")
    new.hint("rebalance", "domain_key", "year").write.mode("append").partitionBy("release", "domain_key", "year").saveAsTable(rows, format="parquet")

    version, now = 1, spark.createDataFrame([(release, d) for d in sorted(set(domains))], "release string, domain_key string")
    if spark.catalog.tableExists(valid):
        before = spark.table(valid)
        newest = before.agg(F.max("version")).first()[0] or 0
        version, now = newest + 1, now.unionByName(before.where((F.col("version") == newest) & ~replaced).drop("version"))
    now.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").saveAsTable(valid, format="parquet")
    if not spark.catalog.tableExists(name):
        shown = ", ".join(f"`{c}`" for c in [*columns, "domain_key", "year"])
        newest = f"SELECT release, domain_key FROM {valid} WHERE version = (SELECT max(version) FROM {valid})"
        spark.sql(f"CREATE VIEW {name} AS SELECT {shown} FROM {rows} LEFT SEMI JOIN ({newest}) USING (release, domain_key)")
    return spark.table(name)
