"""Structured Streaming over landed feed entries: ingest, running counts, continuous load.

Landed entries arrive as Parquet files. Each job reads them with a declared
schema and checkpoints its progress, so a stop and restart resumes where it
left off.

Exactly-once output with plain Parquet: every micro-batch writes into its own
``batch_id`` partition with dynamic overwrite. A batch that is replayed after a
failure (Spark replays the same batch id with the same input) rewrites exactly
its own partition, so nothing is lost or doubled.

* Ingest: a repeated landing of an entry is dropped when the same
  (query_domain, entry_xml) key was accepted by an earlier batch (anti-join on
  a SHA-256 key) or lands later in the same batch.
* Running counts: distinct (key, id) pairs are kept in the streaming state
  store by ``dropDuplicates`` with no watermark, because entries may land
  however late and still count; the counts are emitted in update mode into a
  changelog whose newest row per key is the current count. For stores with
  many keys, configure the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.functions import text as tx
from corpuslens.functions.columns import domain_key, month_key, year_key
from corpuslens.functions.lexicons import Lexicons
from corpuslens.sources.feed import FEED_COLUMNS, REJECT_COLUMNS, accepted_papers, parse_entries, rejected_entries
from corpuslens.sources.tables import ENRICHED_COLUMNS, ENRICHED_SCHEMA, RAW_COLUMNS, read_stored

FEED_ENTRY_SCHEMA = T.StructType([
    T.StructField("entry_seq", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("query_domain", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("entry_xml", T.StringType()),
])


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed entries as a stream, read with the declared schema.

    ``source`` is a folder or a glob pattern; with a pattern, a table is read
    whole whether it is one file or a folder of part files.
    """
    reader = spark.readStream.schema(FEED_ENTRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _entry_key() -> F.Column:
    return F.sha2(F.concat_ws("\u0001", F.col("query_domain"), F.col("entry_xml")), 256)


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows into its own batch_id partition (idempotent on replay)."""
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    (
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by).parquet(path)
    )


def _earlier_keys(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Entry keys accepted by batches before ``batch_id``."""
    return read_stored(spark, path, "entry_key string, batch_id long").where(F.col("batch_id") < batch_id).select("entry_key")


def new_accepted_entries(batch: DataFrame, accepted_path: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """(accepted rows new to the store, rejected rows) of one micro-batch of landed entries.

    Within the batch the earliest landing (smallest landed_at, then entry_seq)
    of each (query_domain, entry_xml) is kept; keys accepted by earlier batches
    are dropped.
    """
    spark = batch.sparkSession
    parsed = parse_entries(batch.withColumn("entry_key", _entry_key()))
    rejects = rejected_entries(parsed)
    accepted = accepted_papers(parsed, extra=("entry_key",))
    w = Window.partitionBy("entry_key").orderBy(F.asc("landed_at"), F.asc("entry_seq"))
    earliest = accepted.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1).drop("r")
    return earliest.join(_earlier_keys(spark, accepted_path, batch_id), "entry_key", "left_anti"), rejects


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Append one micro-batch: new accepted papers to ``papers``, rejects to ``rejects``."""
    accepted, rejects = new_accepted_entries(batch, f"{out_dir}/papers", batch_id)
    accepted = accepted.select(*FEED_COLUMNS, "entry_key").persist()
    _write_batch(accepted, f"{out_dir}/papers", batch_id)
    _write_batch(rejects.select(*REJECT_COLUMNS), f"{out_dir}/rejects", batch_id)
    accepted.unpersist()


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, output_mode: str = "append"):
    """Start a foreachBatch query with a checkpoint; with available_now, run to the end of the input."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def feed_stream_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse landed entries continuously; returns the accepted papers stored so far."""
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    run_stream(stream, lambda df, bid: ingest_batch(df, bid, out_dir), checkpoint)
    return read_ingested(spark, out_dir)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = (
        "entry_seq long, title string, summary string, submission_date date, id string, author array<string>, "
        "primary_category string, categories array<string>, query_domain string, landed_at timestamp"
    )
    return read_stored(spark, f"{out_dir}/papers", schema).select(*FEED_COLUMNS)


def read_stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "entry_seq long, request_id long, landed_at timestamp, reason string, entry_xml string"
    return read_stored(spark, f"{out_dir}/rejects", schema).select(*REJECT_COLUMNS)


# Running counts --------------------------------------------------------------------

def _accepted_stream(stream: DataFrame) -> DataFrame:
    return accepted_papers(parse_entries(stream))


def _changelog_handler(path: str, keys: Sequence[str]):
    def handle(df: DataFrame, batch_id: int) -> None:
        _write_batch(df, path, batch_id)

    return handle


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str], value: str) -> DataFrame:
    """Current value per key: the row of the newest batch in an update-mode changelog."""
    schema = ", ".join([*(f"{k} string" for k in keys), f"{value} long", "batch_id long"])
    log = read_stored(spark, path, schema)
    return log.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value)).orderBy(*keys)


def stream_papers_per_month(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct ids per (domain_key, month) of accepted entries, kept up to date as entries land."""
    papers = _accepted_stream(read_feed_stream(spark, source, max_files_per_trigger))
    pairs = papers.select(
        domain_key("query_domain").alias("domain_key"), month_key("submission_date").alias("month"), "id"
    ).dropDuplicates(["domain_key", "month", "id"])
    counts = pairs.groupBy("domain_key", "month").agg(F.count("id").alias("papers"))
    run_stream(counts, _changelog_handler(f"{out_dir}/changes", ["domain_key", "month"]), checkpoint,
               output_mode="update")
    return read_changelog(spark, f"{out_dir}/changes", ["domain_key", "month"], "papers")


def stream_word_trend(spark: SparkSession, source: str, lex: Lexicons, words: Sequence[str], out_dir: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct ids per (domain_key, year, word) whose title tokens hold each chosen word."""
    chosen = sorted({t for t in words if t is not None})
    papers = _accepted_stream(read_feed_stream(spark, source, max_files_per_trigger))
    tokens = tx.clean_tokens(F.col("title"), lex.stop_words)
    hits = F.array_intersect(tokens, F.array(*[F.lit(w) for w in chosen])) if chosen else F.array().cast(
        "array<string>")
    pairs = papers.select(
        domain_key("query_domain").alias("domain_key"), year_key("submission_date").alias("year"), "id",
        F.explode(hits).alias("word"),
    ).dropDuplicates(["domain_key", "year", "word", "id"])
    counts = pairs.groupBy("domain_key", "year", "word").agg(F.count("id").alias("count"))
    keys = ["domain_key", "year", "word"]
    run_stream(counts, _changelog_handler(f"{out_dir}/changes", keys), checkpoint, output_mode="update")
    return read_changelog(spark, f"{out_dir}/changes", keys, "count").where(F.col("count") > 0)


def enrich_batch(batch: DataFrame, batch_id: int, out_dir: str, lex: Lexicons) -> None:
    """Append one micro-batch of new accepted entries, cleaned and scored, to the enriched table."""
    accepted, rejects = new_accepted_entries(batch, f"{out_dir}/keys", batch_id)
    accepted = accepted.persist()
    _write_batch(accepted.select("entry_key"), f"{out_dir}/keys", batch_id)
    _write_batch(rejects.select(*REJECT_COLUMNS), f"{out_dir}/rejects", batch_id)
    rows = accepted.select(*RAW_COLUMNS, "query_domain").withColumns({
        "cleaned_title": tx.clean_tokens(F.col("title"), lex.stop_words),
        "cleaned_summary": tx.clean_tokens(F.col("summary"), lex.stop_words),
    })
    rows = tx.with_sentiment(rows, {"sentiment_title": "title", "sentiment_summary": "summary"}, lex.sentiment)
    rows = rows.withColumns({
        "domain_key": domain_key("query_domain"), "year": F.year("submission_date").cast("int"),
    }).select(*ENRICHED_COLUMNS)
    # Gathered by partition first; otherwise every task would write a file for each domain and year.
    (
        rows.hint("rebalance", "domain_key", "year").withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("domain_key", "year", "batch_id").parquet(f"{out_dir}/table")
    )
    accepted.unpersist()


def stream_enrich_and_load(spark: SparkSession, source: str, lex: Lexicons, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean, score and append landed entries to a table partitioned by domain_key and year.

    Each batch writes below domain_key=/year=/batch_id=, so a replayed batch
    replaces only its own files. Returns the table as read back.
    """
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    run_stream(stream, lambda df, bid: enrich_batch(df, bid, out_dir, lex), checkpoint)
    return read_enriched_stream_table(spark, out_dir)


def read_enriched_stream_table(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(ENRICHED_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return read_stored(spark, f"{out_dir}/table", schema).select(*ENRICHED_COLUMNS)
