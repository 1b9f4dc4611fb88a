"""Repeatable samples of labelled documents, and the split that keeps rows out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """A fold from 0 to ``folds - 1`` that depends on nothing but the document's id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def spread_sample(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` of the ids, in an order that has nothing to do with their values.

    The bound holds whatever the input's size, so the result may be broadcast.
    """
    return ids.orderBy(F.xxhash64("doc_id", F.lit("sample"))).limit(rows)


def labels_of(labels: DataFrame, name: str) -> DataFrame:
    """One row per labelled document with ``label`` 0 or 1; of differing labels the higher counts."""
    known = labels.select("doc_id", F.col(name).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))
