"""The load from landed entries to the enriched table, also when it is stopped and started again."""

from __future__ import annotations

import datetime

import pytest

from corpuslens.functions.lexicons import Lexicons
from corpuslens.plans import harvest_load, jobs
from corpuslens.session import new_run_dir
from corpuslens.sources import storage
from tests.fixtures import SENTIMENT, STOP_WORDS, edge_papers

LEX = Lexicons(stop_words=STOP_WORDS, sentiment={w: (p, i, m) for w, p, i, m in SENTIMENT})


def _feed(spark):
    """Made-up requests and entries: a refreshed slice, a new one, a stored one left alone, and a broken entry."""
    requests = spark.createDataFrame(
        [(1, "hep-ex", 2012, 2013, None, True), (2, "cs.LG", 2013, 2014, None, False), (3, "math.CO", 2013, 2014, None, False)],
        "request_id long, domain string, start_year int, end_year int, max_per_window int, refresh boolean")
    landed = [("hep-ex", "new1", "2012-03-04"), ("hep-ex", "new1", "2012-03-04"), ("cs.LG", "new2", "2013-03-04"),
              ("math.CO", "new3", "2013-05-06"), ("math.CO", "new4", "2013-99-06")]
    xml = "<entry><id>{}</id><published>{}T00:00:00Z</published><title>Good graphs</title></entry>"
    entries = [(i, datetime.datetime(2020, 1, 1), 1, d, xml.format(n, day)) for i, (d, n, day) in enumerate(landed)]
    return requests, spark.createDataFrame(
        entries, "entry_seq long, landed_at timestamp, request_id long, query_domain string, entry_xml string")


def _rows(table):
    return sorted((r["domain_key"], r["year"], r["id"], r["cleaned_title"], round(r["sentiment_title"], 4)) for r in table.collect())


def test_harvest_joins_stored_and_new_slices(spark):
    requests, entries = _feed(spark)
    work = new_run_dir(spark, "load")
    found = harvest_load.harvest_and_load(requests, entries, edge_papers(spark), LEX, jobs.new_table_name("load"), work)
    assert [(d, y, i) for d, y, i, *_ in _rows(found)] == [
        ("cs_AI", 2013, "p5"), ("cs_LG", 2013, "p5"), ("cs_LG", 2013, "p6"), ("hep_ex", 2012, "new1"), ("hep_ex", 2013, "p4"),
        ("math_CO", 2013, "new3"),
    ]
    assert [r["reason"] for r in spark.read.parquet(f"{work}/rejects").collect()] == ["bad_timestamp"]
    assert next(r for r in _rows(found) if r[2] == "new3")[3:] == (["good", "graphs"], 0.7)


def test_chosen_domains_are_replaced_and_others_stay(spark):
    requests, entries = _feed(spark)
    table = jobs.new_table_name("load")
    jobs.enrich_and_load(edge_papers(spark), LEX, table)
    others = [r for r in _rows(spark.table(table)) if r[0] != "hep_ex"]
    only = edge_papers(spark).where("harvest_domain = 'cs.AI'")
    found = harvest_load.harvest_and_load(requests.limit(0), entries.limit(0), only, LEX, table, new_run_dir(spark, "load"), ["hep-ex"])
    assert _rows(found) == others


@pytest.mark.parametrize("stop", range(4))
def test_a_stopped_load_goes_on_where_it_was(spark, monkeypatch, stop):
    requests, entries = _feed(spark)
    load = lambda table, work: harvest_load.harvest_and_load(requests, entries, edge_papers(spark), LEX, table, work, domains_at_once=1)
    loaded, replace, add = [], storage.replace_domains, harvest_load.LoadLog.add

    def stopping(*args, domains, **kwargs):
        if len(loaded) == stop:
            raise KeyboardInterrupt
        replace(*args, domains=domains, **kwargs)
        loaded.extend(domains)

    table, work = jobs.new_table_name("load"), new_run_dir(spark, "load")
    monkeypatch.setattr(storage, "replace_domains", stopping)
    with pytest.raises(KeyboardInterrupt):
        load(table, work)
    # Stopped once more, after a domain was written but before this was logged.
    stop = 99
    monkeypatch.setattr(harvest_load.LoadLog, "add", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        load(table, work)
    monkeypatch.setattr(harvest_load.LoadLog, "add", add)
    found = _rows(load(table, work))
    monkeypatch.setattr(storage, "replace_domains", replace)
    assert found == _rows(load(jobs.new_table_name("load"), new_run_dir(spark, "load")))
    assert len(loaded) == len(set(loaded)) + 1  # only the domain that was not logged is loaded twice
