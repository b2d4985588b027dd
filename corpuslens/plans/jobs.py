"""End-to-end jobs: the enrich-and-load, domain replacement, harvest and storage round trips.

Each job is one Spark plan over whole tables: a partition-pruned scan, native
expressions for cleaning and scoring, and one parallel partitioned write.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions import text as tx
from corpuslens.functions.columns import domain_key, domain_key_value
from corpuslens.functions.lexicons import Lexicons
from corpuslens.operators.dataset import paper_records
from corpuslens.session import new_run_dir
from corpuslens.sources import harvest, releases, storage, tables
from corpuslens.sources.tables import ENRICHED_COLUMNS, ENRICHED_SCHEMA, RAW_COLUMNS


def enrich(papers: DataFrame, lex: Lexicons, cleaner: str = "tokens", domain_source: str = "harvest_domain") -> DataFrame:
    """Raw rows plus cleaned tokens and sentiment of title and summary, keyed by domain and year.

    cleaner 'tokens' is the default ASCII cleaner, 'lemmas' the lemmatizing one.
    Null or empty text gives an empty token list and a 0.0 score.
    """
    if cleaner not in ("tokens", "lemmas"):
        raise ValueError(f"unknown cleaner {cleaner!r}; expected 'tokens' or 'lemmas'")
    rows = tables.spread_for_cpu(papers.select(*RAW_COLUMNS, domain_source))
    sources = {"cleaned_title": "title", "cleaned_summary": "summary"}
    if cleaner == "tokens":
        rows = rows.withColumns({c: tx.clean_tokens(F.col(src), lex.stop_words) for c, src in sources.items()})
    else:
        rows = tx.with_clean_lemmas(rows, sources, lex.stop_words, lex.lemmas, lex.exceptions)
    rows = tx.with_sentiment(rows, {"sentiment_title": "title", "sentiment_summary": "summary"}, lex.sentiment)
    return rows.select(
        *RAW_COLUMNS, "cleaned_title", "cleaned_summary", "sentiment_title", "sentiment_summary",
        domain_key(domain_source).alias("domain_key"), F.year("submission_date").cast("int").alias("year"),
    )


def enrich_and_load(papers: DataFrame, lex: Lexicons, table: str, cleaner: str = "tokens") -> DataFrame:
    """Clean, score and load rows into a table partitioned by (domain_key, year).

    The domains present in ``papers`` are replaced whole (stale years of those
    domains disappear); all other domains stay as they are. Returns the table.
    """
    storage.replace_domains(enrich(papers, lex, cleaner), table)
    return read_enriched_table(papers.sparkSession, table)


def load_domains(spark: SparkSession, store_root: str, domains, start_year: int, end_year: int, lex: Lexicons,
                 table: str, cleaner: str = "tokens") -> DataFrame:
    """The load as a whole: scan the stored slices of some domains and years, enrich, replace those domains.

    Years without a stored slice are skipped; each listed domain is
    replaced whole in ``table`` and other domains stay untouched.
    """
    rows = tables.scan_slice_store(spark, store_root, domains, start_year, end_year)
    keys = [domain_key_value(d) for d in domains]
    storage.replace_domains(enrich(rows, lex, cleaner, domain_source="domain_key"), table, domains=keys)
    return read_enriched_table(spark, table)


def enrich_and_publish(papers: DataFrame, lex: Lexicons, name: str, domains: Sequence[str], cleaner: str = "tokens") -> DataFrame:
    """Like :func:`enrich_and_load` for some domains, but readers of ``name`` never see a domain half replaced.

    The rows are written beside the old ones and shown all at once. A load that is stopped
    at any point leaves the old rows readable.
    """
    keys = [domain_key_value(d) for d in domains]
    rows = papers.where(domain_key("harvest_domain").isin(keys))
    return releases.publish_domains(enrich(rows, lex, cleaner), name, keys).select(*ENRICHED_COLUMNS)


def read_enriched_table(spark: SparkSession, table: str) -> DataFrame:
    """The enriched catalog table with its columns in the enriched order."""
    return spark.table(table).select(*ENRICHED_COLUMNS)


def new_table_name(label: str) -> str:
    """A fresh catalog table name for one run."""
    return f"corpuslens_{label}_{uuid.uuid4().hex[:12]}"


def replace_domain_table(papers: DataFrame, lex: Lexicons, table: str, domain: str = "hep-ex",
                         from_year: int = 2015) -> DataFrame:
    """Reload one domain from its rows with year >= from_year; other domains stay untouched."""
    key = domain_key_value(domain)
    reload_rows = papers.where(
        (domain_key("harvest_domain") == F.lit(key)) & (F.year("submission_date") >= from_year)
    )
    storage.replace_domains(enrich(reload_rows, lex), table, domains=[key])
    return read_enriched_table(papers.sparkSession, table)


def write_year_partitioned(enriched: DataFrame, path: str, domain: str = "hep-ex") -> DataFrame:
    """Write one domain's enriched rows partitioned by year, replacing the path; returns the read-back."""
    key = domain_key_value(domain)
    storage.write_year_partitioned(enriched.where(F.col("domain_key") == F.lit(key)), path)
    spark = enriched.sparkSession
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path).select(*ENRICHED_COLUMNS)


def write_parquet_overwrite(enriched: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Replace a path with the enriched rows; returns the read-back."""
    storage.write_parquet_overwrite(enriched, path, files)
    return enriched.sparkSession.read.schema(ENRICHED_SCHEMA).parquet(path).select(*ENRICHED_COLUMNS)


SLICE_SCHEMA = (
    "title string, summary string, submission_date date, id string, author array<string>, "
    "primary_category string, categories array<string>, domain_key string, year int"
)


def harvest_raw_slices(requests: DataFrame, entries: DataFrame, out_dir: str) -> DataFrame:
    """Run the harvest: windows, parsed entries, per-window selection, raw slices written by domain and year.

    Writes three datasets under ``out_dir``: ``slices`` (partitioned by
    domain_key and year, dynamic overwrite, so a rerun rewrites the same slices
    and other domains stay), ``rejects`` and ``window_counts``. Entries are
    parsed once for the three writes. Returns the slices as read back.
    """
    from corpuslens.sources.feed import parse_entries, rejected_entries

    spark = requests.sparkSession
    parsed = parse_entries(entries, stage=True)
    storage.write_raw_slices(harvest.harvest_slices(requests, entries, parsed=parsed), f"{out_dir}/slices")
    rejected_entries(parsed).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    harvest.harvest_window_counts(requests, entries, parsed).write.mode("overwrite").parquet(f"{out_dir}/window_counts")
    return read_slices(spark, f"{out_dir}/slices")


def read_slices(spark: SparkSession, path: str) -> DataFrame:
    """Raw slices stored by domain_key and year, read with the declared schema."""
    return spark.read.schema(SLICE_SCHEMA).parquet(path).select(*harvest.SLICE_COLUMNS)


def incremental_harvest(requests: DataFrame, entries: DataFrame, stored: DataFrame, out_dir: str | None = None,
                        parsed: DataFrame | None = None) -> DataFrame:
    """Harvest only slices not yet stored, plus the stored slices a refresh request covers.

    ``stored`` holds the store's rows (with ``harvest_domain``). Stored slices
    are its distinct (domain_key, year) pairs. New slices are harvested; stored
    slices are left alone unless a request with refresh true has a window in
    them, in which case they are harvested again and replaced whole. With
    ``out_dir`` the output is written there partitioned by domain_key and year
    (dynamic overwrite, so a restart neither loses nor doubles rows). ``parsed`` is
    as in :func:`corpuslens.sources.harvest.harvest_slices`.
    """
    have = stored.select(domain_key("harvest_domain").alias("domain_key"),
                         F.year("submission_date").cast("int").alias("year")).distinct()
    windows = harvest.harvest_windows(requests)
    refreshed = (
        windows.where(F.col("refresh"))
        .select("domain_key", F.year("window_start").cast("int").alias("year"))
        .distinct()
        .join(have, ["domain_key", "year"], "left_semi")
    )
    settled = have.join(refreshed, ["domain_key", "year"], "left_anti")
    out = harvest.harvest_slices(requests, entries, parsed=parsed, skip=settled)
    if out_dir is not None:
        storage.write_raw_slices(out, out_dir)
        return tables.read_stored(requests.sparkSession, out_dir, SLICE_SCHEMA).select(*harvest.SLICE_COLUMNS)
    return out


def union_slices(stored: DataFrame, harvested: DataFrame) -> DataFrame:
    """Stored slices and harvested ones as one raw table; a harvested slice replaces its stored one whole.

    ``stored`` holds raw rows with ``harvest_domain``, ``harvested`` has
    ``domain_key`` and ``year`` too. Columns are matched by name, repeated rows stay.
    """
    old = stored.select(domain_key("harvest_domain").alias("domain_key"),
                        F.year("submission_date").cast("int").alias("year"), *RAW_COLUMNS)
    renewed = harvested.select("domain_key", "year").distinct()
    return storage.union_slices([old.join(renewed, ["domain_key", "year"], "left_anti"), harvested]).select(
        *harvest.SLICE_COLUMNS)


def csv_sample_roundtrip(papers: DataFrame, path: str, n: int = 1000) -> DataFrame:
    """The first n rows by id through CSV and back, in the raw column order with lists as JSON text."""
    out = storage.csv_sample_roundtrip(papers, path, n)
    return out.select(
        F.col("title").cast("string"), F.col("summary").cast("string"), F.col("submission_date").cast("date"),
        F.col("id").cast("string"), F.col("author").cast("string"), F.col("primary_category").cast("string"),
        F.col("categories").cast("string"), F.col("harvest_domain").cast("string"),
    )


# Runners of (spark, base_dir) ---------------------------------------------------------

def _inputs(spark: SparkSession, base_dir: str, *names: str) -> Lexicons:
    read = {n: tables.read_table(spark, base_dir, n) for n in names}
    return Lexicons.from_tables(read.get("stop_words"), read.get("noun_lemmas"), read.get("noun_exceptions"),
                                read.get("sentiment_lexicon"))


def _papers(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.scan_fixed_schema(spark, tables.table_path(base_dir, "papers"))


def run_enrich_and_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled load: every stored slice cleaned (default cleaner), scored and loaded."""
    lex = _inputs(spark, base_dir, "stop_words", "sentiment_lexicon")
    return enrich_and_load(_papers(spark, base_dir), lex, new_table_name("enriched"), "tokens")


def run_enrich_and_load_lemmas(spark: SparkSession, base_dir: str) -> DataFrame:
    """The command-line load: like the scheduled one, with the lemmatizing cleaner."""
    lex = _inputs(spark, base_dir, "stop_words", "noun_lemmas", "noun_exceptions", "sentiment_lexicon")
    return enrich_and_load(_papers(spark, base_dir), lex, new_table_name("enriched_lemmas"), "lemmas")


def run_replace_domain_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load everything, then reload hep-ex from its rows of 2015 on."""
    lex = _inputs(spark, base_dir, "stop_words", "sentiment_lexicon")
    table = new_table_name("enriched")
    papers = _papers(spark, base_dir)
    enrich_and_load(papers, lex, table, "tokens")
    return replace_domain_table(papers, lex, table, "hep-ex", 2015)


def run_write_year_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """hep-ex enriched rows written partitioned by year and read back."""
    lex = _inputs(spark, base_dir, "stop_words", "sentiment_lexicon")
    path = f"{new_run_dir(spark, 'year-partitioned')}/data"
    return write_year_partitioned(enrich(_papers(spark, base_dir), lex), path, "hep-ex")


def run_write_parquet_overwrite(spark: SparkSession, base_dir: str, path: str | None = None,
                                files: int | None = None) -> DataFrame:
    """Enriched rows replacing whatever ``path`` held (a fresh folder by default), read back."""
    lex = _inputs(spark, base_dir, "stop_words", "sentiment_lexicon")
    path = path or f"{new_run_dir(spark, 'overwrite')}/data"
    return write_parquet_overwrite(enrich(_papers(spark, base_dir), lex), path, files)


def run_bulk_load(spark: SparkSession, base_dir: str, table: str | None = None, mode: str = "truncate") -> DataFrame:
    """The papers file loaded into a table (a fresh one by default); returns loaded and total counts."""
    return storage.bulk_load(spark, tables.table_path(base_dir, "papers"), table or new_table_name("bulk"), mode)


def run_csv_sample_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 1,000 stored rows by id written to CSV and read back with inferred types."""
    path = f"{new_run_dir(spark, 'csv-sample')}/sample"
    return csv_sample_roundtrip(_papers(spark, base_dir), path, 1000)


def run_harvest_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly query windows of every harvest request."""
    return harvest.harvest_windows(tables.read_table(spark, base_dir, "harvest_requests")).orderBy(
        "request_id", "window_start")


def run_harvest_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each harvest window's kept papers as raw slice rows."""
    return harvest.harvest_slices(tables.read_table(spark, base_dir, "harvest_requests"),
                                  tables.read_table(spark, base_dir, "feed_entries"))


def run_harvest_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries found, kept and dropped per harvest window."""
    return harvest.harvest_window_counts(tables.read_table(spark, base_dir, "harvest_requests"),
                                         tables.read_table(spark, base_dir, "feed_entries"))


def run_harvest_raw_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full harvest: slices written by domain and year, with rejects and window counts."""
    return harvest_raw_slices(tables.read_table(spark, base_dir, "harvest_requests"),
                              tables.read_table(spark, base_dir, "feed_entries"),
                              new_run_dir(spark, "harvest"))


def run_incremental_harvest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harvest of the slices not yet stored plus refreshed ones, written by domain and year."""
    return incremental_harvest(tables.read_table(spark, base_dir, "harvest_requests"),
                               tables.read_table(spark, base_dir, "feed_entries"),
                               _papers(spark, base_dir),
                               f"{new_run_dir(spark, 'incremental')}/slices")


def run_union_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored slices joined with what an incremental harvest adds or renews."""
    return union_slices(_papers(spark, base_dir), run_incremental_harvest(spark, base_dir))


def run_feed_to_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed feed entries parsed into the raw paper schema."""
    from corpuslens.sources.feed import feed_to_papers

    return feed_to_papers(tables.read_table(spark, base_dir, "feed_entries"))


def run_feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed feed entries that cannot be parsed, with the reason."""
    from corpuslens.sources.feed import feed_rejects

    return feed_rejects(tables.read_table(spark, base_dir, "feed_entries"))


def run_slice_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored slices per domain key and year with size and date range."""
    from corpuslens.operators.audit import slice_catalog

    return slice_catalog(_papers(spark, base_dir))


def run_raw_slice_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeats, revised texts and missing fields per harvested category."""
    from corpuslens.operators.audit import raw_slice_audit

    return raw_slice_audit(_papers(spark, base_dir))


# Streaming runners. A stream takes a folder as its source or a glob pattern; the
# braces make the table's path a pattern that fits a single file as well as a folder.

FEED_TABLE = "{feed_entries}.parquet"


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    out = new_run_dir(spark, label)
    return out, f"{out}/_checkpoint"


def run_feed_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed entries parsed as a stream into papers and rejects; returns the papers."""
    from corpuslens.streaming import feeds

    out, ck = _stream_dirs(spark, "feed-stream")
    return feeds.feed_stream_ingest(spark, f"{base_dir}/{FEED_TABLE}", out, ck)


def run_stream_papers_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running distinct paper counts per domain and month over the entry stream."""
    from corpuslens.streaming import feeds

    out, ck = _stream_dirs(spark, "stream-monthly")
    return feeds.stream_papers_per_month(spark, f"{base_dir}/{FEED_TABLE}", out, ck)


def run_stream_word_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running yearly paper counts of the default title words per domain over the stream."""
    from corpuslens.plans.reports import DEFAULT_WORDS
    from corpuslens.streaming import feeds

    out, ck = _stream_dirs(spark, "stream-words")
    lex = _inputs(spark, base_dir, "stop_words")
    return feeds.stream_word_trend(spark, f"{base_dir}/{FEED_TABLE}", lex, DEFAULT_WORDS, out, ck)


def run_stream_enrich_and_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed entries cleaned, scored and appended to a partitioned table as a stream."""
    from corpuslens.streaming import feeds

    out, ck = _stream_dirs(spark, "stream-enrich")
    lex = _inputs(spark, base_dir, "stop_words", "sentiment_lexicon")
    return feeds.stream_enrich_and_load(spark, f"{base_dir}/{FEED_TABLE}", lex, out, ck)


def run_publish_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per stored paper, published as a new data set."""
    return releases.publish(paper_records(_papers(spark, base_dir)), new_table_name("dataset"), ["paper_id"])
