"""Every corpus operator on empty tables, on rows of nulls, and beside columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpuslens.llm import (
    licenses,
    mixing,
    multiset_hash,
    packing,
    quality,
    simhash,
    site_style,
    toxicity,
    url_filter,
    vector_search,
)

# Made-up texts; "blorgh" stands for abuse.
SAMPLE = [(f"some plain words number {i}{' blorgh blorgh' * (i % 2)}".encode(), i % 2) for i in range(60)]
TOXICITY, QUALITY = toxicity.fit(SAMPLE), quality.fit(SAMPLE, epochs=2)

# Names that the operators use for columns of their own.
TAKEN = ("size", "words", "source_size", "target", "rank", "step", "print", "id", "node", "component", "component_id", "spans",
         "start", "length", "ids", "sequence_id", "offset", "score", "part", "host", "rest", "whole", "n", "a", "b")

KEEP_COLUMNS = {
    "toxicity": lambda docs: toxicity.drop_toxic(docs, TOXICITY),
    "quality": lambda docs: quality.keep_good(docs, QUALITY, 0.0),
    "near duplicates": simhash.drop_near_duplicates,
    "mixture": mixing.mix,
}
ONE_ROW_EACH = {
    "licenses": licenses.license_notices,
    "mixture": mixing.assign_copies,
    "near duplicates": simhash.near_duplicates,
    "fingerprints": lambda docs: docs.select("doc_id", multiset_hash.multiset_hash("text").alias("own")),
    "toxicity": lambda docs: docs.select("doc_id", toxicity.toxicity("text", TOXICITY).alias("p")),
    "quality": lambda docs: docs.select("doc_id", quality.quality("text", QUALITY).alias("p")),
}


def odd_documents(spark):
    """Null ids, texts and sources, a repeated row, and extra columns under names already taken."""
    rows = [(1, "one two three four five six", "a"), (1, "one two three four five six", "a"), (2, None, "a"), (3, "", None),
            (None, "a text without an id", "b"), (None, None, None), (4, "\u0000� \U0001f600", ""), (5, "word " * 30_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.withColumns({name: F.lit("x") for name in TAKEN})


@pytest.mark.parametrize("name", KEEP_COLUMNS)
def test_filters_keep_all_columns(spark, name):
    docs = odd_documents(spark)
    kept = KEEP_COLUMNS[name](docs)
    assert kept.columns == docs.columns
    assert {r["size"] for r in kept.collect()} == {"x"}
    assert KEEP_COLUMNS[name](docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_row_with_an_id_gets_a_result(spark, name):
    docs = odd_documents(spark)
    found = {r["doc_id"] for r in ONE_ROW_EACH[name](docs).collect()}
    assert found - {None} == {1, 2, 3, 4, 5}
    assert ONE_ROW_EACH[name](docs.limit(0)).count() == 0


def test_packing_takes_every_row_with_an_id(spark):
    rows = packing.pack(odd_documents(spark)).collect()
    assert {r["doc_id"] for r in rows} - {None} == {1, 2, 3, 4, 5}
    assert sum(r["length"] for r in rows if r["doc_id"] == 2) == 1  # a null text is its end mark alone


def test_passages_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert toxicity.toxic_passages(docs, TOXICITY).count() == 0
    made = spark.createDataFrame([(7, "fine words " * 20 + "blorgh " * 5 + "fine words " * 20)], "doc_id long, text string")
    passages = toxicity.toxic_passages(made, TOXICITY).collect()
    assert [(p["first_word"], p["last_word"]) for p in passages] == [(40, 44)]


def test_pages_and_addresses_of_nulls(spark):
    rows = [(1, None, None), (2, "", ""), (None, "http://a.com", "<p>x"), (3, "http://a.com", "<p>unclosed <b>text &#xZZ; &amp"), (3, "http://a.com", "<" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({name: F.lit("x") for name in TAKEN})
    texts = site_style.extract_text(pages).collect()
    assert len(texts) == 5 and all(r["_text"] is not None for r in texts)
    assert site_style.extract_text(pages.limit(0)).count() == 0
    hosts = pages.select(url_filter.url_host("url").alias("h"), url_filter.url_path("url").alias("p"))
    assert {(r["h"], r["p"]) for r in hosts.collect()} == {("", ""), ("a.com", "")}


def test_vector_search_without_vectors(spark):
    for rows in ([], [(1, None), (None, [1.0, 0.0])], [(1, [1.0, 2.0])]):
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({n: F.lit("x") for n in TAKEN})
        index = vector_search.build_index(vectors)
        assert vector_search.search(index, index.rows.select("vec_id", "vector"), 5).count() == 0


def test_training_without_labels_scores_all_alike(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, None), (None, 1), (99, 1)], "doc_id long, toxic int").withColumn("quality", F.col("toxic"))
    for model, score in ((toxicity.train(docs, labels), toxicity.toxicity), (quality.train(docs, labels), quality.quality)):
        assert len({r[0] for r in docs.select(score("text", model)).collect()}) == 1
