"""Harvest planning and selection: request windows, per-window caps, raw slices.

A harvest request asks for one category over a range of years. It expands into
monthly windows; each window keeps at most ``cap`` of the papers found for it,
newest first. The feed entries that answered the windows are already landed,
so selection is a set of joins and a windowed top-k over the landed rows.

Scale notes. The windows table is small (requests times months) and AQE turns
the join against it into a broadcast at run time. Windows whose entries fit
under the cap need no ranking at all; only over-full windows are ranked, first
inside (window, salt) groups and then across at most ``salts * cap`` survivors,
so a window that holds a third of all rows never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.columns import domain_key
from corpuslens.functions.ranking import top_k_per_group
from corpuslens.sources.feed import accepted_papers, parse_entries
from corpuslens.sources.tables import RAW_COLUMNS

DEFAULT_CAP = 10_000
DEFAULT_SALTS = 64

SLICE_COLUMNS = ["domain_key", "year", *RAW_COLUMNS]


def harvest_windows(requests: DataFrame) -> DataFrame:
    """One row per request and calendar month from January of start_year to December of end_year - 1.

    The end year is excluded, so empty and reversed ranges give no rows. The
    domain is copied as typed; cap defaults to 10,000.
    """
    valid = requests.where(F.col("end_year") > F.col("start_year"))
    first = F.make_date(F.col("start_year"), F.lit(1), F.lit(1))
    last = F.make_date(F.col("end_year") - 1, F.lit(12), F.lit(1))
    months = valid.select(
        "request_id", "domain", "max_per_window", "refresh",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("window_start"),
    )
    return months.select(
        "request_id", "domain", domain_key("domain").alias("domain_key"), "window_start",
        F.last_day("window_start").alias("window_end"),
        F.coalesce(F.col("max_per_window"), F.lit(DEFAULT_CAP)).cast("int").alias("cap"),
        "refresh",
    )


def window_caps(windows: DataFrame) -> DataFrame:
    """Distinct (domain_key, window_start) with the largest cap among the requests sharing it."""
    return windows.groupBy("domain_key", "window_start").agg(
        F.max("window_end").alias("window_end"), F.max("cap").alias("cap")
    )


def first_landings(entries: DataFrame) -> DataFrame:
    """One landing per (query_domain, entry_xml): the one with the smallest entry_seq.

    The smallest entry_seq per SHA-256 fingerprint of (query_domain, entry_xml) is
    a hash aggregation over short keys; the entries themselves are then picked by it.
    """
    key = F.sha2(F.concat_ws("\u0001", F.col("query_domain"), F.col("entry_xml")), 256)
    first = entries.groupBy(key.alias("entry_key")).agg(F.min("entry_seq").alias("entry_seq")).select("entry_seq")
    return entries.join(first, "entry_seq", "left_semi")


def window_entries(requests: DataFrame, entries: DataFrame, parsed: DataFrame | None = None,
                   skip: DataFrame | None = None) -> DataFrame:
    """Accepted, once-counted entries joined to every window they belong to.

    An entry belongs to a window when its query_domain equals the window's
    domain exactly and its submission date lies inside the window. Windows are
    whole calendar months, so that is an equi-join on (domain, first day of the
    month): a busy domain spreads over its months instead of meeting every
    window of the domain in one range join. Windows of the slices in ``skip``
    (``domain_key`` and ``year``) are left out before any entry is looked at.
    """
    windows = harvest_windows(requests)
    if skip is not None:
        windows = windows.withColumn("year", F.year("window_start")).join(skip, ["domain_key", "year"], "left_anti")
    domain_windows = windows.select(F.col("domain").alias("query_domain"), "domain_key", "window_start").distinct()
    caps = window_caps(windows).select("domain_key", "window_start", "cap")
    if parsed is None:
        papers = accepted_papers(parse_entries(first_landings(entries), stage=True))
    else:
        firsts = first_landings(entries).select("entry_seq")
        papers = accepted_papers(parsed).join(firsts, "entry_seq", "left_semi")
    papers = papers.withColumn("window_start", F.trunc("submission_date", "month"))
    joined = papers.join(domain_windows, ["query_domain", "window_start"])
    return joined.join(caps, ["domain_key", "window_start"])


def _keep_capped(in_windows: DataFrame, salts: int) -> DataFrame:
    """Rows kept under each window's cap: the first cap by date desc, id asc, entry_seq asc."""
    key = ["domain_key", "window_start"]
    order = [F.desc("submission_date"), F.asc_nulls_first("id"), F.asc("entry_seq")]
    found = in_windows.groupBy(*key).agg(F.count("*").alias("found"))
    marked = in_windows.join(found, key)
    under = marked.where(F.col("found") <= F.col("cap"))
    over = marked.where(F.col("found") > F.col("cap"))
    kept_over = top_k_per_group(over, key, order, "cap", "entry_seq", rank_name="r", salts=salts).drop("r")
    return under.unionByName(kept_over)


def harvest_slices(requests: DataFrame, entries: DataFrame, salts: int = DEFAULT_SALTS,
                   parsed: DataFrame | None = None, skip: DataFrame | None = None) -> DataFrame:
    """Each window's kept papers as raw slice rows: domain_key, year and the seven raw columns.

    ``parsed`` may hold :func:`parse_entries` of ``entries`` already computed, so
    a job that also lists rejects parses each entry once.
    """
    kept = _keep_capped(window_entries(requests, entries, parsed, skip), salts)
    return kept.select("domain_key", F.year("submission_date").cast("int").alias("year"), *RAW_COLUMNS)


def harvest_window_counts(requests: DataFrame, entries: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per distinct window: entries found, kept under the cap and dropped by it."""
    windows = window_caps(harvest_windows(requests))
    found = window_entries(requests, entries, parsed).groupBy("domain_key", "window_start").agg(
        F.count("*").alias("found")
    )
    counts = windows.join(found, ["domain_key", "window_start"], "left").withColumn(
        "found", F.coalesce("found", F.lit(0)).cast("long")
    )
    kept = F.least(F.col("found"), F.col("cap").cast("long"))
    return counts.select(
        "domain_key", "window_start", "window_end", "cap", "found", kept.alias("kept"),
        (F.col("found") - kept).alias("dropped"),
    ).orderBy("domain_key", "window_start")
