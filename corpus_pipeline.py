"""Prepares a text corpus for training: filters, de-duplicates, decontaminates and packs ``documents``.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one works on. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import classifier, decontaminate, jobs, simhash, substring_repeats
from revlens.llm.common import table
from revlens.session import run_id, work_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return classifier.without_low_quality(docs, jobs.training_labels(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=3, errors=2)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts 100-byte strings that occurred earlier out of the texts of all documents.

    Documents with a benchmark item count as later than all others, since the next stage drops them: a passage that
    they share with another document stays in the other one.
    """
    marked = decontaminate.leaks_marked(docs, table(spark, data_dir, "benchmark"), "_leaks")
    return substring_repeats.with_repeats_removed(marked, length=100, order=("_leaks", "doc_id")).drop("_leaks")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the tokens of what is left into training sequences."""
    return jobs.pack(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written to the shared folder and read again."""
    folder = work_path(spark, "corpus", run_id())
    docs = table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
