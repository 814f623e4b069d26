"""A bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_sample(labels: DataFrame, doc_id: str, label: str, max_rows: int) -> DataFrame:
    """``doc_id, label`` of at most ``max_rows`` rows with a 0/1 label, drawn by hash of the id.

    Rows without an id or label are left out, and so are ids with contradicting labels.
    """
    known = (labels.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(label).cast("int").alias("label"))
             .where("doc_id is not null and label in (0, 1)").groupBy("doc_id")
             .agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other").drop("other"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
