"""Labelled documents for fitting a classifier: a bounded sample, and rows kept back to test it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str, parts: int = 5, part: int = 0) -> Column:
    """True for the documents whose labels are never learned from: one of ``parts`` equal parts of all."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % parts == part


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, parts: int = 5, part: int = 0) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents, drawn by a hash of doc_id.

    Held-out documents (see ``held_out``) and null labels are left out. Only the chosen ids are
    sent to the tasks that read the texts.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out("doc_id", parts, part))
              .select("doc_id", F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
