"""Each operator over the tables of a folder, as ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm import (
    licenses,
    minhash,
    mixing,
    multiset_hash,
    packing,
    quality,
    simhash,
    site_style,
    toxicity,
    url_filter,
    vector_search,
    whitening,
)
from corpuslens.llm.staging import stored

#: Addresses that are always allowed or blocked; the vocabulary judges all others.
URL_RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", "html")
    texts = site_style.extract_text(pages)
    return texts.select("page_id", "url", F.col("_text").alias("text"), F.char_length("_text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector: ``query_id, rank, vec_id, score``."""
    index = vector_search.build_index(_table(spark, base_dir, "embeddings"))
    return vector_search.search(index, index.rows.where("vec_id % 20 = 0").select("vec_id", "vector"), 20)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the
    exact phrases; ``labels`` holds those of similar notices too, and ``score`` is
    the best share of a template that was found.
    """
    found = licenses.license_notices(_table(spark, base_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(exact, lambda s: s["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(exact).alias("base_labels"),
        names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"),
    )


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mixture takes from every document: ``doc_id, size, source_size, target, taken``."""
    mixed = mixing.assign_copies(_table(spark, base_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target", (F.col("_mix.size") * F.col("_mix.copies")).alias("taken")
    )


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's address: ``page_id, host, path, rule, verdict``."""
    parts = _table(spark, base_dir, "pages").select(
        "page_id", url_filter.url_host("url").alias("host"), url_filter.url_path("url").alias("path")
    )
    ruled = parts.withColumn("fits", url_filter.matching_rule("host", "path", URL_RULES))
    by_terms = F.when(url_filter.blocked_by_vocabulary("host", "path"), "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", "fits.rule", F.coalesce("fits.verdict", by_terms).alias("verdict"))


def edit_fingerprints(edits: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``edits`` has ``doc_id``, ``text``, ``edited_text`` and ``next_id``, the id of
    the document to compare with besides the edited text.
    """
    prints = stored(edits.select(
        "doc_id",
        "next_id",
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
        multiset_hash.multiset_hash("text").alias("own"),
        multiset_hash.multiset_hash("edited_text").alias("edited"),
    ), "edit-fingerprints")
    others = prints.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next")).distinct()
    return prints.join(others, "next_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        multiset_hash.as_text(F.col("own")).alias("fingerprint"),
        multiset_hash.as_text(F.col("edited")).alias("edited_fingerprint"),
        multiset_hash.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        multiset_hash.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: ``doc_id, fingerprint, component_id``."""
    groups = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens, with a checksum of their ids."""
    pieces = packing.pack(_table(spark, base_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds: ``doc_id, held_out, score, predicted``."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = quality.train(docs, labels.where(_fold(5) != 0))
    return _scored(docs, _fold(5) == 0, quality.quality("text", model))


def text_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds: ``doc_id, held_out, score, predicted``."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = toxicity.train(docs, labels.where(_fold(4) != 2))
    return _scored(docs, _fold(4) == 2, toxicity.toxicity("text", model))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector on the first four principal components: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``deviation`` is null where the exact number does not fit a long.
    """
    rows = whitening.whiten(_table(spark, base_dir, "embeddings"), 4)
    shares = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "on")
    return rows.select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error", shares).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "on.whitened", "on.explained", "identity_error"
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of documents with similar wording for every document: ``doc_id, n_shingles, component_id, kept``."""
    groups = minhash.near_duplicates(_table(spark, base_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
