"""Feed parsing, rejects, harvest windows and per-window caps, checked against brute force."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpuslens.sources import feed, harvest, tables

NS = 'xmlns="http://www.w3.org/2005/Atom" xmlns:{p}="http://example.org/ext"'


# Feed entries below are made up for the tests, including the deliberately
# broken ones (bad timestamps, a truncated element).
def entry(published="<published>2012-07-31T23:59:00Z</published>", prefix="ext", tail="</entry>",
          title="<title>Observation of the Higgs boson</title>"):
    return (
        f"<entry {NS.format(p=prefix)}>\n  <id>p1</id>\n  {published}\n  {title}\n"
        "  <summary>A good Higgs &amp; boson signal.</summary>\n"
        "  <author><name>A</name></author>\n  <author><name> B </name></author>\n"
        f'  <{prefix}:primary_category term="hep-ex"/>\n'
        '  <category term="hep-ex"/>\n  <category term="cs.AI"/>\n' + tail
    )


def landed(spark, xmls):
    rows = [(i, datetime.datetime(2020, 1, 1, 0, 0, i), 7, "hep-ex", datetime.date(2012, 7, 1),
             datetime.date(2012, 7, 31), x) for i, x in enumerate(xmls)]
    return spark.createDataFrame(rows, "entry_seq bigint, landed_at timestamp, request_id bigint, query_domain string, "
                                       "window_start date, window_end date, entry_xml string")


def test_parse_a_good_entry_and_reject_the_bad_ones(spark):
    xmls = [
        entry(),
        entry(prefix="meta"),
        entry(published="<published>2012-13-31T23:59:00Z</published>"),
        entry(published="<published>2012/07/31T23:59:00</published>"),
        entry(published="<published>2012-02-30T10:00:00Z</published>"),
        entry(published="<published>2012-07-31T24:00:00Z</published>"),
        entry(published=""),
        entry(published="<published></published>"),
        entry(tail=""),
        entry(title=""),
    ]
    entries = landed(spark, xmls)
    good = {r["entry_seq"]: r for r in feed.feed_to_papers(entries).collect()}
    bad = {r["entry_seq"]: r["reason"] for r in feed.feed_rejects(entries).collect()}
    assert sorted(good) == [0, 1, 9]
    assert bad == {2: "bad_timestamp", 3: "bad_timestamp", 4: "bad_timestamp", 5: "bad_timestamp",
                   6: "missing_published", 7: "missing_published", 8: "malformed"}
    r = good[0]
    assert r["submission_date"] == datetime.date(2012, 7, 31)
    assert r["author"] == ["A", " B "]
    assert r["categories"] == ["hep-ex", "cs.AI"]
    assert r["primary_category"] == "hep-ex" and good[1]["primary_category"] == "hep-ex"
    assert r["summary"] == "A good Higgs & boson signal."
    assert good[9]["title"] is None


def test_every_landing_is_either_accepted_or_rejected(spark, sf001):
    entries = tables.read_table(spark, sf001, "feed_entries")
    ok = feed.feed_to_papers(entries).select("entry_seq")
    bad = feed.feed_rejects(entries).select("entry_seq")
    assert ok.join(bad, "entry_seq").count() == 0
    assert ok.count() + bad.count() == entries.count()


def test_harvest_windows(spark):
    reqs = spark.createDataFrame(
        [(1, "hep-ex", 2012, 2013, None, False), (2, "cs.AI", 2015, 2015, 5, True), (3, " x.y", 2016, 2014, 5, False)],
        "request_id bigint, domain string, start_year int, end_year int, max_per_window int, refresh boolean",
    )
    w = harvest.harvest_windows(reqs).orderBy("window_start").collect()
    assert len(w) == 12
    feb = [r for r in w if r["window_start"] == datetime.date(2012, 2, 1)][0]
    assert feb["window_end"] == datetime.date(2012, 2, 29) and feb["cap"] == 10000
    assert feb["domain_key"] == "hep_ex"


def brute_force_slices(spark, requests, entries) -> list[tuple]:
    """The harvest selection written out row by row in pandas."""
    req = requests.toPandas()
    ent = entries.toPandas()
    papers = feed.feed_to_papers(entries).toPandas().set_index("entry_seq")
    first = ent.sort_values("entry_seq").drop_duplicates(["query_domain", "entry_xml"])
    first = first[first["entry_seq"].isin(papers.index)]
    windows = []
    for _, r in req.iterrows():
        for y in range(r["start_year"], r["end_year"]):
            for m in range(1, 13):
                start = datetime.date(y, m, 1)
                end = (pd.Timestamp(start) + pd.offsets.MonthEnd(0)).date()
                cap = 10000 if pd.isna(r["max_per_window"]) else int(r["max_per_window"])
                key = r["domain"].replace("-", "_").replace(".", "_")
                windows.append((r["domain"], key, start, end, cap))
    caps, members = {}, {}
    for dom, key, start, end, cap in windows:
        caps[(key, start)] = max(cap, caps.get((key, start), 0))
        members.setdefault((key, start), set()).add((dom, end))
    out = []
    for (key, start), doms in members.items():
        rows = []
        for dom, end in doms:
            for _, e in first[first["query_domain"] == dom].iterrows():
                p = papers.loc[e["entry_seq"]]
                if start <= p["submission_date"] <= end:
                    rows.append((p["submission_date"], "" if p["id"] is None else p["id"], e["entry_seq"], p))
        rows.sort(key=lambda t: (-t[0].toordinal(), t[1], t[2]))
        for d, _, seq, p in rows[: caps[(key, start)]]:
            out.append((key, d.year, p["title"], p["id"], seq))
    return sorted(out, key=lambda t: (t[0], t[4]))


@pytest.mark.parametrize("cap", [None, 1, 3])
def test_harvest_slices_equal_brute_force(spark, sf001, cap):
    requests = tables.read_table(spark, sf001, "harvest_requests")
    if cap is not None:
        requests = requests.withColumn("max_per_window", F.lit(cap))
    entries = tables.read_table(spark, sf001, "feed_entries")
    got = harvest.harvest_slices(requests, entries, salts=4)
    # entry_seq is not an output column; recover it through the row's text and id for the comparison
    keyed = feed.feed_to_papers(entries).select("entry_seq", "title", "id", "submission_date", "query_domain")
    expected = brute_force_slices(spark, requests, entries)
    assert got.count() == len(expected)
    got_keys = sorted((r["domain_key"], r["year"], r["title"], r["id"]) for r in got.collect())
    assert got_keys == sorted((k, y, t, i) for k, y, t, i, _ in expected)
    assert keyed.count() >= len(expected)


def test_window_counts_add_up_to_the_slices(spark, sf001):
    requests = tables.read_table(spark, sf001, "harvest_requests").withColumn("max_per_window", F.lit(2))
    entries = tables.read_table(spark, sf001, "feed_entries")
    counts = harvest.harvest_window_counts(requests, entries)
    kept = counts.agg(F.sum("kept")).first()[0]
    assert kept == harvest.harvest_slices(requests, entries).count()
    assert counts.where(F.col("found") != F.col("kept") + F.col("dropped")).count() == 0
    assert counts.where(F.col("dropped") > 0).count() > 0


def test_feed_files_are_read_with_the_xml_source(spark, tmp_path):
    body = entry().replace(f" {NS.format(p='ext')}", "") + entry(prefix="meta").replace(
        f" {NS.format(p='meta')}", "") + "<entry><id>p3</id><published>bad</entry>"
    (tmp_path / "feed.xml").write_text(
        '<feed xmlns="http://www.w3.org/2005/Atom" xmlns:ext="http://example.org/ext" '
        'xmlns:meta="http://example.org/ext">' + body + "</feed>")
    papers, rejects = feed.read_feed_files(spark, str(tmp_path), "hep-ex")
    rows = papers.collect()
    assert [r["primary_category"] for r in rows] == ["hep-ex", "hep-ex"]
    assert rows[0]["author"] == ["A", " B "] and rows[0]["submission_date"] == datetime.date(2012, 7, 31)
    assert [r["reason"] for r in rejects.collect()] == ["malformed"]


def test_selection_from_parsed_entries_equals_parsing_inside(spark, sf001):
    requests = tables.read_table(spark, sf001, "harvest_requests").withColumn("max_per_window", F.lit(2))
    entries = tables.read_table(spark, sf001, "feed_entries")
    parsed = feed.parse_entries(entries)
    a = sorted(map(repr, harvest.harvest_slices(requests, entries, parsed=parsed).collect()))
    b = sorted(map(repr, harvest.harvest_slices(requests, entries).collect()))
    assert a == b
    c = sorted(map(tuple, harvest.harvest_window_counts(requests, entries, parsed).collect()))
    assert c == sorted(map(tuple, harvest.harvest_window_counts(requests, entries).collect()))
