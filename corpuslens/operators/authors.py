"""Who writes the stored papers, and with how many others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.session import session_conf, staged

WHITE_SPACE = " \t\n\x0b\f\r"
#: Logarithm of the registers of a coauthor sketch: a standard error of about 1.2%; small numbers are exact.
SKETCH_SIZE = 13
#: Authors from which a paper's sketch takes kilobytes, and how many of their writers a task holds in memory (8 KB each).
CROWD, HELD_AUTHORS = 256, 1 << 14


def _merged_crowds(sketches: DataFrame) -> DataFrame:
    """One sketch for each author of papers with very many authors.

    Such papers have few writers between them, but each of these is on many. By default
    Spark sorts all rows, sketches included, once a task meets more than 128 authors.
    """
    merged = sketches.groupBy("author").agg(F.hll_union_agg("authors").alias("authors"))
    with session_conf(sketches.sparkSession, "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", str(HELD_AUTHORS)):
        return staged(merged, "crowd-sketches")


def author_profiles(papers: DataFrame) -> DataFrame:
    """``author, papers, first_date, last_date, fields, coauthors`` of every author name.

    Names are compared exactly, without white space at their ends; null and empty ones are
    skipped. ``fields`` counts main categories. ``coauthors`` is estimated: each paper's
    authors form one sketch, and an author's sketches are merged, so that papers with
    thousands of authors never become pairs of authors.
    """
    names = F.transform("author", lambda name: F.btrim(name, F.lit(WHITE_SPACE)))
    listed = papers.select("id", "submission_date", "primary_category", F.explode(F.array_distinct(names)).alias("author"))
    per_paper = listed.where("author <> ''").groupBy("author", "id").agg(
        F.min("submission_date").alias("first_date"), F.max("submission_date").alias("last_date"),
        F.collect_set("primary_category").alias("fields"))
    together = per_paper.groupBy("id").agg(F.hll_sketch_agg("author", SKETCH_SIZE).alias("authors"), F.count("*").alias("n"))
    sketches = per_paper.select("author", "id").join(together, "id")
    crowds = _merged_crowds(sketches.where(F.col("n") > CROWD).select("author", "authors"))
    met = sketches.where(F.col("n") <= CROWD).select("author", "authors").unionByName(crowds).groupBy("author").agg(
        (F.hll_sketch_estimate(F.hll_union_agg("authors")) - 1).alias("coauthors"))
    profiles = per_paper.groupBy("author").agg(
        F.count("*").alias("papers"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.size(F.array_distinct(F.flatten(F.collect_set("fields")))).alias("fields"))
    return profiles.join(met, "author")
