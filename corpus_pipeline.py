"""Preparing a corpus for training: quality, repeated lines, near duplicates, leaks, mixing.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on. ``run``
applies all of them to the ``documents`` table; every stage is written as a Parquet table in
the shared checkpoint folder and read again, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.benchmark_search import drop_contaminated
from ridgeline.llm.line_runs import drop_repeated_lines
from ridgeline.llm.ngram_join import keep_one_of_each_group
from ridgeline.llm.quality_votes import keep_good_documents
from ridgeline.llm.source_mix import mix_documents
from ridgeline.session import checkpoint
from ridgeline.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that at least three of them hold. A document that consisted
    of nothing else stays with an empty text."""
    cleaned = drop_repeated_lines(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with tempered shares of source, language and topic, and each document's
    probability of being in it."""
    return mix_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("mixing sources to target weights", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
