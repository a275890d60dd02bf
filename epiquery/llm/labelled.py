"""Labelled texts to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed number from 0 to ``folds`` - 1 for each document, by the checksum of its id as text; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts (text, label), picked by a hash of the id; null labels are left out.

    The pick is made among the labels, so the documents are scanned once and
    joined with at most ``rows`` broadcast ids.
    """
    picked = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(rows)
    )
    texts = documents.select("doc_id", "text")
    return texts.join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("text", "label")
