"""One record per paper, for publishing the stored slices as a data set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION = r"v([0-9]{1,9})\z"


def _fullest(column: str, is_empty: Column) -> Column:
    """One value of a column: null only if all are null, empty only if none has contents; the same one on every run."""
    return F.max(F.struct(F.col(column).isNotNull().alias("known"), (~is_empty).alias("full"), F.col(column).alias("value")))["value"]


def _merged(column: str) -> Column:
    """The distinct elements of all lists of a column, sorted, without nulls."""
    return F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_set(column)))))


def paper_records(papers: DataFrame) -> DataFrame:
    """One row per paper, merging its cross-listings, repeated rows, revised texts and versions.

    An id ends in its version, such as ``v2``; the rest is ``paper_id``. Texts, authors and
    categories come from the rows of the newest version, rows without a version being
    older than all others. ``first_date`` and ``harvest_domains`` cover all rows.
    Repeating or reordering rows changes nothing.
    """
    version = F.regexp_extract("id", VERSION, 1)
    rows = papers.withColumns({
        "paper_id": F.regexp_replace("id", VERSION, ""),
        "version": F.when(version != "", version.cast("int")),
        "categories": F.coalesce("categories", F.array().cast("array<string>")),
    })
    versions = rows.groupBy("paper_id", "version").agg(
        F.min("submission_date").alias("first_date"),
        _fullest("title", F.coalesce(F.col("title") == "", F.lit(True))).alias("title"),
        _fullest("summary", F.coalesce(F.col("summary") == "", F.lit(True))).alias("summary"),
        _fullest("author", F.coalesce(F.size("author") < 1, F.lit(True))).alias("author"),
        F.min("primary_category").alias("primary_category"),
        _merged("categories").alias("categories"),
        F.collect_set("harvest_domain").alias("harvest_domains"),
    )
    current = F.struct("version", "title", "summary", "author", "primary_category", "categories")
    return versions.groupBy("paper_id").agg(
        F.max_by(current, F.coalesce("version", F.lit(-1))).alias("c"),
        F.min("first_date").alias("first_date"),
        _merged("harvest_domains").alias("harvest_domains"),
    ).select("paper_id", "c.version", "first_date", "c.title", "c.summary", "c.author", "c.primary_category", "c.categories", "harvest_domains")
