"""Cleaners, lemmas and sentiment on hand-picked texts, plus laws on the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpuslens.functions import text as tx
from corpuslens.functions.lexicons import Lexicons
from corpuslens.plans import queries
from corpuslens.sources import tables

from fixtures import SENTIMENT, STOP_WORDS


def one(spark, expr_fn, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr_fn(F.col("t")).alias("x")).first()["x"]


def test_clean_tokens_drops_symbols_short_words_and_stop_words(spark):
    got = one(spark, lambda c: tx.clean_tokens(c, STOP_WORDS), "State-of-the-art B decay searches at 13 TeV")
    assert got == ["stateoftheart", "decay", "searches", "tev"]


@pytest.mark.parametrize("value, expected", [
    (None, []),
    ("", []),
    ("Schrödinger's don't", ["schrdingers", "dont"]),
    ("a\u000bb cd\u000bef", ["cd", "ef"]),
    ("  Two  spaces\tand\nlines  ", ["two", "spaces", "lines"]),
])
def test_clean_tokens_edges(spark, value, expected):
    assert one(spark, lambda c: tx.clean_tokens(c, STOP_WORDS), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("Don't stop-believing, naïve al. 'quoted' 13 α-decay e.g.", ["do", "naïve", "al", "quoted"]),
    ("The 'standard' model's 'discovery', we've", ["the", "standard", "model", "discovery", "we"]),
    ("Results (2012): higgs; boson!", ["results", "higgs", "boson"]),
    ("wait... what?", ["wait", "what"]),
    (None, []),
])
def test_word_tokens(spark, value, expected):
    assert one(spark, tx.word_tokens, value) == expected


def test_remove_words_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "higgs", "the", "higgs", "of"],)], "t array<string>")
    got = df.select(tx.remove_words(F.col("t"), STOP_WORDS).alias("x")).first()["x"]
    assert got == ["higgs", "higgs"]


LEMMAS = ["decay", "matrix", "wolf", "analysis", "man", "box", "church", "bus", "fly", "dish"]
EXCEPTIONS = {"matrices": "matrix", "analyses": "analysis", "data": "datum"}


@pytest.mark.parametrize("word, lemma", [
    ("decays", "decay"), ("matrices", "matrix"), ("wolves", "wolf"), ("boxes", "box"), ("churches", "church"),
    ("men", "man"), ("analyses", "analysis"), ("buses", "bus"), ("flies", "fly"), ("dishes", "dish"),
    ("data", "data"), ("decay", "decay"), ("unknownwords", "unknownwords"),
])
def test_noun_lemma(spark, word, lemma):
    df = spark.createDataFrame([([word],)], "t array<string>")
    got = df.select(tx.lemmatize(F.col("t"), LEMMAS, EXCEPTIONS).alias("x")).first()["x"]
    assert got == [lemma]


def test_changing_forms_cover_every_changed_word():
    forms = set(tx.changing_forms(LEMMAS, EXCEPTIONS))
    for w in ["decays", "wolves", "boxes", "men", "matrices", "flies"]:
        assert w in forms


LEX = {w: (p, i, m) for w, p, i, m in SENTIMENT}


@pytest.mark.parametrize("value, score", [
    ("A good Higgs boson signal. The Higgs boson decays.", 0.7),
    ("No dark\nmatter is found", 0.0),
    ("", 0.0),
    (None, 0.0),
    ("Learning of the machine is not good", -0.35),
    ("Very good results", 0.91),
    ("not very good", -0.269231),
    ("good and bad", 0.0),
    ("It isn't good", -0.35),
    ("very", 0.2),
])
def test_sentiment(spark, value, score):
    df = spark.createDataFrame([(value,)], "t string")
    got = tx.with_sentiment(df, {"s": "t"}, LEX).first()["s"]
    assert got == pytest.approx(score, abs=1e-6)


def test_cleaned_tokens_law_on_stored_papers(spark, sf001):
    df = queries.clean_tokens(spark, sf001)
    stop = set(r[0] for r in tables.read_table(spark, sf001, "stop_words").collect())
    bad = df.select(F.explode(F.concat("cleaned_title", "cleaned_summary")).alias("w")).where(
        ~F.col("w").rlike("^[a-z]{2,}$") | F.col("w").isin(sorted(stop))
    )
    assert bad.count() == 0
    assert df.count() == tables.read_table(spark, sf001, "papers").count()


def test_clean_lemmas_keeps_the_length_of_the_stop_free_list(spark, sf001):
    lemmas = queries.clean_lemmas(spark, sf001).select("cleaned_summary")
    words = queries.remove_stopwords(spark, sf001).select("summary_words")
    assert sorted(len(r[0]) for r in lemmas.collect()) == sorted(len(r[0]) for r in words.collect())


def test_lexicon_size_is_checked(spark):
    df = spark.range(20).select(F.col("id").cast("string").alias("word"))
    with pytest.raises(ValueError):
        from corpuslens.functions.lexicons import word_list

        word_list(df, "word", max_rows=10)
    assert Lexicons.from_tables(stop_words=df).stop_words[:2] == ["0", "1"]


def test_lemma_sql_equals_the_column_form(spark, sf001):
    lex = Lexicons.from_tables(
        stop_words=tables.read_table(spark, sf001, "stop_words"),
        noun_lemmas=tables.read_table(spark, sf001, "noun_lemmas"),
        noun_exceptions=tables.read_table(spark, sf001, "noun_exceptions"),
    )
    words = queries.remove_stopwords(spark, sf001).select("summary_words")
    both = tx.with_lemmas(words, {"a": "summary_words"}, lex.lemmas, lex.exceptions).select(
        "a", tx.lemmatize(F.col("summary_words"), lex.lemmas, lex.exceptions).alias("b"))
    assert both.where(F.col("a") != F.col("b")).count() == 0
    odd = spark.createDataFrame([(["it's", "a\\\\b", "women", None],)], "t array<string>")
    got = tx.with_lemmas(odd, {"a": "t"}, ["woman", "it's"], {"women": "woman"}).first()["a"]
    assert got == ["it's", "a\\\\b", "woman", None]
