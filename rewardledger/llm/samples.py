"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, label columns, text)`` of at most ``size`` labelled documents, the same ones every time.

    The labels with the smallest hashed ids are taken, which is a random choice that doesn't depend on
    how the rows are stored; at most ``size`` of them are broadcast to the scan of the texts. An id counts
    once: of repeated rows, the smallest label and the smallest text are taken.
    """
    names = [c for c in labels.columns if c != id_col]
    once = (labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(F.struct(*names)).alias("_label"))
            .select(id_col, "_label.*"))
    chosen = once.orderBy(F.xxhash64(id_col), id_col).limit(size)
    found = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
    return found.groupBy(id_col, *names).agg(F.min("text").alias("text"))
