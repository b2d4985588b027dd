"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> list[tuple[bytes, int]]:
    """Texts and 0/1 labels of at most ``most`` labelled documents, for training on the driver.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the
    column ``label``. The sample is drawn by a hash of the id, so a rerun draws
    the same one. A document labelled twice counts with its larger label; null
    labels and ids are left out and null texts count as empty. Only the chosen
    ids, at most ``most``, are broadcast; the documents are read in place.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
        .withColumnRenamed("doc_id", "_id")
    )
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    found = (
        docs.select("doc_id", text.alias("_text"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select("_id", "_text", "_label")
        .limit(most)
        .collect()
    )
    return [(bytes(r["_text"]), r["_label"]) for r in sorted(found, key=lambda r: (r["_id"], bytes(r["_text"])))]
