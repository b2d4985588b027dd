"""Phrases, bursts and turning points against brute-force versions."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from corpuslens.functions.lexicons import Lexicons
from corpuslens.operators.authors import author_profiles
from corpuslens.operators.bursts import term_bursts
from corpuslens.operators.phrases import frequent_phrases
from corpuslens.operators.turning_points import piece_starts, trend_breaks
from corpuslens.sources.tables import STORED_SCHEMA

from fixtures import STOP_WORDS

LEX = Lexicons(stop_words=STOP_WORDS)
WORDS = "quark gluon lepton boson decay mass".split()


def papers(spark, rows):
    """``rows`` of (id, year, text), the text being title and abstract."""
    return spark.createDataFrame([(t, t, datetime.date(y, 3, 1), i, [], "hep-ex", [], "hep-ex") for i, y, t in rows], STORED_SCHEMA)


def made_up_texts():
    """Random texts, a paragraph of 45 words that papers share whole or in part, repeats, and odd texts."""
    rng = random.Random(3)
    shared = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(45)]
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 12))) for _ in range(40)]
    texts += [" ".join(["quark", *shared[: 45 - 5 * (i % 3)], rng.choice(WORDS)]) for i in range(9)]
    texts += [None, "", "mass", "mass " * 9, "mass of the mass " * 4]
    return [(f"p{i}", 2000 + i % 7, t) for i, t in enumerate(texts)] + [("p1", 2003, texts[0]), ("p1", 2001, texts[1])]


def all_phrases(rows, least):
    having = defaultdict(set)
    for paper, _, text in rows:
        words = [w for w in (text or "").split() if w not in STOP_WORDS]
        for a, b in itertools.combinations(range(len(words) + 1), 2):
            if b - a > 1:
                having[tuple(words[a:b])].add(paper)
    counts = {p: len(ids) for p, ids in having.items() if len(ids) >= least}
    covered = {part for p, n in counts.items() for part in (p[1:], p[:-1]) if counts.get(part) == n}
    return {(" ".join(p), len(p), n) for p, n in counts.items() if p not in covered}


@pytest.mark.parametrize("least", [2, 5])
def test_phrases_of_every_length(spark, least):
    rows = made_up_texts()
    got = [tuple(r) for r in frequent_phrases(papers(spark, rows), LEX, min_papers=least).collect()]
    assert len(got) == len(set(got)) and set(got) == all_phrases(rows, least)
    assert max(n for _, n, _ in got) > 40


def test_no_phrases_without_texts(spark):
    assert frequent_phrases(papers(spark, [("p", 2000, None)]), LEX).count() == 0
    assert frequent_phrases(papers(spark, []), LEX).count() == 0


def best_bursts(r, n):
    p = sum(r) / sum(n)
    if 2 * p >= 1:
        return []
    gain = [a * math.log(2) + (b - a) * math.log((1 - 2 * p) / (1 - p)) for a, b in zip(r, n)]
    cost, best = math.log(len(n)), None
    for marks in itertools.product((0, 1), repeat=len(n)):
        runs = [[i for i, _ in g] for on, g in itertools.groupby(enumerate(marks), lambda m: m[1]) if on]
        rank = (round(sum(gain[i] for run in runs for i in run) - cost * len(runs), 9), -sum(marks))
        if best is None or rank > best[0]:
            best = rank, runs
    return [(run[0], run[-1], sum(r[i] for i in run), sum(gain[i] for i in run) - cost) for run in best[1]]


def test_bursts_equal_the_best_of_all_markings(spark):
    rng = random.Random(5)
    years = [1999, 2000, 2001, 2004, 2005, 2006, 2007, 2010]
    n = [rng.randrange(20, 40) for _ in years]
    terms = {w: [rng.randrange(0, rng.choice([2, 4, 18])) for _ in years] for w in WORDS} | {"common": n}
    # Every title starts with its own word, so that no pair but those at its end repeats.
    rows = [(f"{y}-{i}", y, " ".join([f"x{chr(97 + i % 26)}"] + [w for w, r in terms.items() if i < r[k]]))
            for k, y in enumerate(years) for i in range(n[k])]
    found = term_bursts(papers(spark, rows + rows[:50]), LEX)
    got = sorted(tuple(r) for r in found.where(found.term.isin(list(terms))).collect())
    want = sorted((w, years[a], years[b], c, s) for w, r in terms.items() for a, b, c, s in best_bursts(r, n))
    assert [g[:4] for g in got] == [w[:4] for w in want] and len(want) > 3
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want])
    assert found.where("strength <= 0").count() == 0
    assert term_bursts(papers(spark, []), LEX).count() == 0


def cheapest_division(x, y, least, piece_cost):
    def residual(a, b):
        line = np.polyfit(x[a:b] - x[a], y[a:b], 1)
        return float(((np.polyval(line, x[a:b] - x[a]) - y[a:b]) ** 2).sum())

    n, single = len(x), residual(0, len(x))
    divisions = [(0, *s) for k in range(n // least) for s in itertools.combinations(range(least, n - least + 1), k)
                 if all(b - a >= least for a, b in zip((0, *s), s))]
    return list(min(divisions, key=lambda s: sum(residual(a, b) for a, b in zip(s, (*s[1:], n))) + (len(s) - 1) * piece_cost * math.log(n) * single / n))


def test_pieces_equal_the_cheapest_division():
    rng = np.random.default_rng(1)
    found = set()
    for k in range(12):
        x = np.cumsum(rng.integers(28, 62, 18)).astype(float)
        y = np.abs(np.arange(18.0) - 4 - k % 9) * (k % 4) + rng.normal(0, 0.4, 18)
        starts = piece_starts(x, y, 4, 1.0)
        assert starts == cheapest_division(x, y, 4, 1.0)
        found.add(len(starts))
    assert len(found) > 1


def test_known_breaks_are_found(spark):
    months = [f"{2000 + i // 12}-{i % 12 + 1:02d}" for i in range(60)]
    bent = [("bent", m, 30.0 * i, float(i if i < 25 else 60 - i) + i % 2 / 10) for i, m in enumerate(months)]
    line = [("line", m, 30.0 * i, 3.0 * i + 1) for i, m in enumerate(months)]
    few = [("few", m, 30.0 * i, float(i > 10)) for i, m in enumerate(months[:23])]
    odd = [("one", "2000-01", 0.0, 5.0), ("one", "2000-02", 30.0, None), ("none", "2000-01", 0.0, None)]
    series = spark.createDataFrame(bent + line + few + odd, "name string, month string, x double, value double")
    got = {(r["name"], r["piece"]): r for r in trend_breaks(series, ["name"]).collect()}
    assert sorted(got) == [("bent", 1), ("bent", 2), ("few", 1), ("line", 1), ("one", 1)]
    assert (got["bent", 1]["last_month"], got["bent", 2]["first_month"]) == (months[24], months[25])
    assert got["bent", 1]["slope"] > 0 > got["bent", 2]["slope"]
    assert tuple(got["one", 1])[2:] == ("2000-01", "2000-01", 1, None, None)
    assert got["line", 1]["slope"] == pytest.approx(0.1) and got["few", 1]["points"] == 23


def test_author_profiles(spark):
    D = datetime.date
    crowd = [f"C{i}" for i in range(3000)]
    rows = [("p1", D(2020, 1, 1), "a", [" Ann\n", "Bo", "Bo", None, " "]), ("p1", D(2019, 1, 1), "b", ["Ann", "Cy"]), ("p2", D(2021, 1, 1), "a", ["Bo"]),
            ("p3", D(2021, 1, 1), "c", None), ("p4", D(2022, 1, 1), "c", ["Dee", *crowd])]
    table = spark.createDataFrame([(None, None, d, i, a, c, [], "x") for i, d, c, a in rows + rows[:1]], STORED_SCHEMA)
    got = {r["author"]: tuple(r)[1:] for r in author_profiles(table).collect()}
    assert len(got) == 3004
    assert got["Ann"] == (1, D(2019, 1, 1), D(2020, 1, 1), 2, 2)
    assert got["Bo"] == (2, D(2020, 1, 1), D(2021, 1, 1), 1, 2)
    assert got["Cy"] == (1, D(2019, 1, 1), D(2019, 1, 1), 1, 2)
    assert got["Dee"][:4] == (1, D(2022, 1, 1), D(2022, 1, 1), 1) and got["Dee"][4] == pytest.approx(3000, rel=0.05)


def test_sketches_of_crowded_papers_are_merged_without_sorting(spark):
    day, crowd = datetime.date(2020, 1, 1), [f"C{i}" for i in range(2000)]
    rows = [(None, None, day, f"p{i}", crowd[i:], "a", [], "x") for i in range(4)] + [(None, None, day, "q", ["C9", "Ann"], "a", [], "x")]
    bus, store = spark.sparkContext._jsc.sc().listenerBus(), spark._jsparkSession.sharedState().statusStore()
    bus.waitUntilEmpty(30_000)
    before = store.executionsCount()
    profiles = author_profiles(spark.createDataFrame(rows, STORED_SCHEMA))
    bus.waitUntilEmpty(30_000)
    runs = [store.executionsList().apply(i) for i in range(before, store.executionsCount())]
    fallbacks = []
    for run in runs:
        values = store.executionMetrics(run.executionId())
        metrics = [run.metrics().apply(i) for i in range(run.metrics().size())]
        fallbacks += [values.get(m.accumulatorId()) for m in metrics if m.name() == "number of sort fallback tasks"]
    assert fallbacks and all(f.isEmpty() or f.get() == "0" for f in fallbacks)
    got = {r["author"]: r["coauthors"] for r in profiles.collect()}
    assert got["Ann"] == 1 and got["C9"] == pytest.approx(2000, rel=0.05)
