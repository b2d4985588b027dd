"""Row-by-row Python versions of the text steps and the feed parser, compared on whole tables."""

from __future__ import annotations

import datetime
import os
import re
import xml.etree.ElementTree as ET

import pytest
import regex

from corpuslens.functions.lexicons import Lexicons
from corpuslens.functions.text import NOUN_SUFFIX_RULES
from corpuslens.plans import queries
from corpuslens.sources import feed, tables

WS = "[ \t\n\x0b\f\r]+"
SPLIT = regex.compile(r"(?:n't|'s|'m|'d|'ll|'re|'ve)(?!\p{L})|--|\.{2,}|[()\[\]{}<>\"`;@#$%&?!*]|[:,](?![0-9])")
LETTERS = regex.compile(r"^\p{L}+$")


def py_word_tokens(text):
    if text is None:
        return []
    parts = re.split(WS, SPLIT.sub(" ", text.lower()))
    out = []
    for p in parts:
        p = re.sub(r"^'+|[.']+$", "", p)
        if LETTERS.match(p):
            out.append(p)
    return out


def py_lemma(w, lemmas, exceptions):
    cands = [w]
    if w in exceptions:
        cands.append(exceptions[w])
    else:
        cands += [w[: len(w) - len(s)] + r for s, r in NOUN_SUFFIX_RULES if w.endswith(s)]
    found = sorted((len(c), c) for c in cands if c in lemmas)
    return found[0][1] if found else w


def py_sentiment(text, lex):
    if text is None:
        return 0.0
    toks = regex.findall(r"\p{L}+", text.lower().replace("n't", " not"))
    vals = []
    for i, t in enumerate(toks):
        if t not in lex:
            continue
        nxt = toks[i + 1] if i + 1 < len(toks) else None
        if lex[t][2] and nxt in lex:
            continue
        has_mod = i > 0 and toks[i - 1] in lex and lex[toks[i - 1]][2]
        start = i - 1 if has_mod else i
        neg = start > 0 and toks[start - 1] in ("no", "not", "never")
        pol = lex[t][0]
        scale = lex[toks[i - 1]][1] if has_mod else lex[t][1]
        v = pol / scale if neg else (pol * scale if has_mod else pol)
        v = max(-1.0, min(1.0, v))
        vals.append(v * -0.5 if neg else v)
    return sum(vals) / len(vals) if vals else 0.0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_word_tokens_lemmas_and_sentiment_match_python(spark, data_root, data):
    sf001 = os.path.join(data_root, data)
    papers = tables.read_table(spark, sf001, "papers").orderBy("id", "harvest_domain", "title", "summary")
    lex = Lexicons.from_tables(
        stop_words=tables.read_table(spark, sf001, "stop_words"),
        noun_lemmas=tables.read_table(spark, sf001, "noun_lemmas"),
        noun_exceptions=tables.read_table(spark, sf001, "noun_exceptions"),
        sentiment_lexicon=tables.read_table(spark, sf001, "sentiment_lexicon"),
    )
    stop, lemmas = set(lex.stop_words), set(lex.lemmas)
    rows = papers.select("id", "harvest_domain", "title", "summary").collect()
    words = {(r["id"], r["harvest_domain"], r["title"], r["summary"]) for r in rows}
    want_words = sorted(
        (i, h, tuple(py_word_tokens(t)), tuple(py_word_tokens(s))) for i, h, t, s in words)
    got_words = sorted((r[0], r[1], tuple(r[2]), tuple(r[3])) for r in queries.word_tokens(spark, sf001).collect())
    assert sorted(set(got_words)) == sorted(set(want_words))

    def lemmas_of(text):
        return tuple(py_lemma(w, lemmas, lex.exceptions) for w in py_word_tokens(text) if w not in stop)

    want_lemmas = sorted(set((i, h, lemmas_of(t), lemmas_of(s)) for i, h, t, s in words))
    got_lemmas = sorted(set((r[0], r[1], tuple(r[2]), tuple(r[3])) for r in queries.lemmatize(spark, sf001).collect()))
    assert got_lemmas == want_lemmas

    want_sent = sorted(set((i, h, round(py_sentiment(t, lex.sentiment), 5), round(py_sentiment(s, lex.sentiment), 5))
                           for i, h, t, s in words))
    got_sent = sorted(set((r[0], r[1], round(r[2], 5), round(r[3], 5))
                          for r in queries.sentiment_scores(spark, sf001).collect()))
    assert got_sent == want_sent


ATOM = "{http://www.w3.org/2005/Atom}"
STAMP = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z$")


def py_parse(xml):
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return "malformed", None
    pub = root.find(ATOM + "published")
    if pub is None or not pub.text:
        return "missing_published", None
    try:
        day = datetime.date.fromisoformat(pub.text[:10])
    except ValueError:
        day = None
    if not STAMP.match(pub.text) or day is None:
        return "bad_timestamp", None

    def text(tag):
        e = root.find(ATOM + tag)
        return None if e is None else (e.text or "")

    primary = [e.get("term") for e in root if e.tag.endswith("}primary_category")]
    return None, (text("title"), text("summary"), day, text("id"),
                  tuple(e.text or "" for e in root.findall(f"{ATOM}author/{ATOM}name")),
                  primary[0] if primary else None,
                  tuple(e.get("term") for e in root.findall(ATOM + "category")))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_feed_parsing_matches_python(spark, data_root, data):
    sf001 = os.path.join(data_root, data)
    entries = tables.read_table(spark, sf001, "feed_entries")
    want_ok, want_bad = {}, {}
    for r in entries.collect():
        reason, row = py_parse(r["entry_xml"])
        if reason:
            want_bad[r["entry_seq"]] = reason
        else:
            want_ok[r["entry_seq"]] = row
    got_bad = {r["entry_seq"]: r["reason"] for r in feed.feed_rejects(entries).collect()}
    assert got_bad == want_bad
    got_ok = {r["entry_seq"]: (r["title"], r["summary"], r["submission_date"], r["id"], tuple(r["author"]),
                               r["primary_category"], tuple(r["categories"]))
              for r in feed.feed_to_papers(entries).collect()}
    assert got_ok == want_ok
