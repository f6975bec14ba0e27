"""From crawled documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table, which is written
before the next stage reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crease.llm import line_dedup, ngram_join, packing, quality, substring_dedup
from crease.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The document columns, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_documents(docs).select(*COLUMNS)


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the line blocks of earlier ones; those with no word left go."""
    return _documents(line_dedup.remove_common_lines(docs).where(r"n_removed = 0 or text rlike '[^\\x20\\x09-\\x0D]'"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.one_of_each_group(docs).select(*COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; those with no word left go."""
    return _documents(substring_dedup.without_repeats(docs).where("text <> ''"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each piece of each document with its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_common_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
