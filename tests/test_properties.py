"""Properties over generated texts: bigram counts, cleaner laws, and the union of slices."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpuslens.functions.columns import bigrams, space_word_count
from corpuslens.functions.text import clean_tokens
from corpuslens.sources.storage import union_slices

from fixtures import STOP_WORDS

ALPHABET = "abcdeABC -.\n\t\x0b'é,;!0"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=40)


def py_clean(t):
    if t is None:
        return []
    kept = re.sub("[^a-z \t\n\x0b\f\r]", "", t.lower())
    return [w for w in re.split("[ \t\n\x0b\f\r]+", kept) if len(w) >= 2 and w not in STOP_WORDS]


@settings(max_examples=6, deadline=None)
@given(texts)
def test_cleaner_bigrams_and_word_counts(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(
        "t", clean_tokens(F.col("t"), STOP_WORDS).alias("tok"), space_word_count("t").alias("n"),
    ).select("t", "tok", "n", bigrams("tok").alias("bi")).collect()
    for r in rows:
        assert r["tok"] == py_clean(r["t"])
        assert len(r["bi"]) == max(len(r["tok"]) - 1, 0)
        assert r["bi"] == [a + " " + b for a, b in zip(r["tok"], r["tok"][1:])]
        assert r["n"] == (None if r["t"] is None else len(r["t"].split(" ")))


def test_union_slices_by_name_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("x", 1)], "v string, id int")
    assert sorted(map(tuple, union_slices([a, b]).collect())) == [(1, "x"), (1, "x")]
    assert union_slices([]) is None
