"""A stored index of the terms of every domain and year, which answers top lists and trends without reading texts.

Each slice (one domain key and year) holds one posting per term and paper, sorted by
term, so that files of other domains are skipped and repeated terms take little
space. A paper is kept as the 64-bit hash of its id, the same in every slice: a
domain family therefore counts a cross-listed paper once.

A refresh compares a fingerprint of each slice with the stored one and writes only
the slices that changed, beside the old ones. The catalog that names the valid
files is written last and in one file, so readers see the old index or the new one.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.columns import bigrams, domain_key, domain_key_value
from corpuslens.functions.lexicons import Lexicons
from corpuslens.operators.enrich import source_text_column, with_tokens
from corpuslens.sources import tables

KINDS = ("word", "pair")
CATALOG_SCHEMA = "version long, build string, domain_key string, year int, fingerprint decimal(38,0)"
POSTING_SCHEMA = "kind string, term string, paper long, build string, domain_key string, year int"


class TermIndex:
    """The index stored below ``path`` for one token column (``cleaned_title`` or ``cleaned_summary``)."""

    def __init__(self, spark: SparkSession, path: str, column: str = "cleaned_title"):
        self.spark, self.path, self.column = spark, path.rstrip("/"), column
        self.text = source_text_column(column)

    def _slices(self) -> DataFrame:
        """The valid slices: those of the newest version of the catalog."""
        catalog = tables.read_stored(self.spark, f"{self.path}/catalog", CATALOG_SCHEMA)
        newest = catalog.agg(F.max("version")).first()[0]
        return catalog.where(F.col("version") == F.lit(newest)).where("domain_key IS NOT NULL")

    def refresh(self, papers: DataFrame, lex: Lexicons) -> int:
        """Bring the index up to date with ``papers`` and return how many slices were written.

        Only new and changed slices are cleaned and written; slices that ``papers`` no
        longer has leave the index. Repeated rows and their order change nothing.
        A stopped refresh leaves the index as it was.
        """
        rows = papers.select("id", self.text, domain_key("harvest_domain").alias("domain_key"),
                             F.year("submission_date").cast("int").alias("year"))
        # The stop words belong to the fingerprint: with other ones, every slice is cleaned anew.
        words = F.lit(zlib.crc32("\n".join(sorted(lex.stop_words)).encode()))
        distinct = rows.select("domain_key", "year", F.xxhash64("id", self.text, F.length(self.text), words).alias("h")).distinct()
        now = distinct.groupBy("domain_key", "year").agg(F.sum(F.col("h").cast("decimal(38,0)")).alias("fingerprint"))
        before = self._slices()
        build, version = uuid.uuid4().hex, (before.agg(F.max("version")).first()[0] or 0) + 1
        same = ["domain_key", "year", "fingerprint"]
        slices = now.join(before.select(*same, F.col("build").alias("old")), same, "left").select(*same, "old").persist()
        try:
            changed = slices.where("old IS NULL").select("domain_key", "year")
            written = changed.count()
            if written:
                tokens = with_tokens(rows.join(changed, ["domain_key", "year"], "left_semi"), self.column, lex)
                terms = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), t.alias("terms")) for k, t in
                                            zip(KINDS, (F.col(self.column), bigrams(self.column))))))
                postings = (
                    tokens.where("id IS NOT NULL").select("domain_key", "year", F.xxhash64("id").alias("paper"), terms.alias("t"))
                    .select("domain_key", "year", "t.kind", F.explode("t.terms").alias("term"), "paper").distinct()
                )
                in_order = postings.withColumn("build", F.lit(build)).repartition("domain_key", "year", F.pmod(F.xxhash64("term"), F.lit(16)))
                (in_order.sortWithinPartitions("domain_key", "year", "kind", "term")
                 .write.mode("append").partitionBy("build", "domain_key", "year").parquet(f"{self.path}/postings"))
            catalog = slices.select(F.lit(version).cast("long").alias("version"), F.coalesce("old", F.lit(build)).alias("build"), *same)
            mark = self.spark.createDataFrame([(version, build, None, None, None)], CATALOG_SCHEMA)  # a version without slices is one too
            catalog.unionByName(mark).coalesce(1).write.mode("append").parquet(f"{self.path}/catalog")
        finally:
            slices.unpersist()
        return written

    def postings(self, domain: str | None = None) -> DataFrame:
        """``domain_key, year, kind, term, paper`` of the valid slices, of one domain family if given."""
        slices = self._slices().select("build", "domain_key", "year")
        rows = tables.read_stored(self.spark, f"{self.path}/postings", POSTING_SCHEMA)
        if domain is not None:
            rows = rows.where(F.col("domain_key").startswith(domain_key_value(domain)))
        return rows.join(slices, ["build", "domain_key", "year"], "left_semi").select("domain_key", "year", "kind", "term", "paper")

    def counts(self) -> DataFrame:
        """Distinct papers of every term per domain key and year: ``domain_key, year, kind, term, papers``."""
        return self.postings().groupBy("domain_key", "year", "kind", "term").agg(F.count("*").alias("papers"))

    def top_terms(self, domain: str, top_n: int = 20, kind: str = "word") -> DataFrame:
        """``term`` and ``count``: the terms that most distinct papers of a domain family have, ties by term."""
        found = self.postings(domain).where(F.col("kind") == kind).groupBy("term").agg(F.count_distinct("paper").alias("count"))
        return found.orderBy(F.desc("count"), "term").limit(max(top_n, 0))

    def term_trend(self, domain: str, terms: Sequence[str], kind: str = "word") -> DataFrame:
        """``year`` (text), ``term`` and ``count``: distinct papers of a domain family having each chosen term."""
        chosen = self.postings(domain).where((F.col("kind") == kind) & F.col("term").isin(sorted(set(terms) - {None})))
        counts = chosen.groupBy("year", "term").agg(F.count_distinct("paper").alias("count"))
        return counts.select(F.lpad(F.col("year").cast("string"), 4, "0").alias("year"), "term", "count").orderBy("year", "term")
