"""Inventory and validation of the stored raw slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.columns import domain_key


def slice_catalog(papers: DataFrame) -> DataFrame:
    """One row per stored (domain_key, year): rows, distinct ids and the date range."""
    return (
        papers.groupBy(domain_key("harvest_domain").alias("domain_key"),
                       F.year("submission_date").cast("int").alias("year"))
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("submission_date").alias("first_date"),
            F.max("submission_date").alias("last_date"),
        )
        .orderBy("domain_key", "year")
    )


def raw_slice_audit(papers: DataFrame) -> DataFrame:
    """Per harvested category: repeats, revised texts and missing or empty fields.

    Whole rows are compared through one fingerprint of all eight columns, and
    (title, summary) pairs through fingerprints too, so the deduplicating
    shuffles move hashes instead of abstracts. The counts never change the slices.
    """
    row_fp = F.sha2(F.to_json(F.struct(*[F.col(c) for c in papers.columns])), 256)
    text_fp = F.sha2(F.to_json(F.struct("title", "summary")), 256)
    keyed = papers.select(
        "harvest_domain", "id", row_fp.alias("row_fp"), text_fp.alias("text_fp"),
        F.col("title").isNull().cast("int").alias("null_title"),
        F.col("summary").isNull().cast("int").alias("null_summary"),
        (F.col("summary") == "").cast("int").alias("empty_summary"),
        F.col("author").isNull().cast("int").alias("null_author"),
        (F.size("author") == 0).cast("int").alias("empty_author"),
    )
    totals = keyed.groupBy("harvest_domain").agg(
        F.count("*").alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("row_fp").alias("distinct_rows"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
          for c in ["null_title", "null_summary", "empty_summary", "null_author", "empty_author"]],
    )
    revised = (
        keyed.select("harvest_domain", "id", "text_fp").distinct()
        .groupBy("harvest_domain", "id").count().where(F.col("count") > 1)
        .groupBy("harvest_domain").agg(F.count("*").alias("revised_ids"))
    )
    return (
        totals.join(revised, "harvest_domain", "left")
        .select(
            "harvest_domain", "rows", "distinct_ids",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            F.coalesce("revised_ids", F.lit(0)).cast("long").alias("revised_ids"),
            "null_title", "null_summary", "empty_summary", "null_author", "empty_author",
        )
        .orderBy("harvest_domain")
    )
