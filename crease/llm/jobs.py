"""Corpus jobs: each reads its whole table from a folder of tables and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.llm import (byte_bpe, language_id, line_dedup, ngram_join, packing, prefix_tree, quality, source_divergence,
                        substring_dedup, token_shards, toxicity, vector_search)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identify_languages(documents(spark, folder))


def repeated_line_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, and how many of them an earlier document holds in common blocks."""
    return line_dedup.line_removal_report(documents(spark, folder))


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of every document's byte-level encoding."""
    return byte_bpe.encoding_digest(documents(spark, folder))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every token sequence of the corpus with its place in the shards written for training."""
    return token_shards.materialise(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of each twentieth one, among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, and how many of them lie in passages that occur elsewhere too."""
    return substring_dedup.removal_digest(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.quality_report(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return ngram_join.near_duplicate_groups(documents(spark, folder))


def source_word_choice(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of the other sources of its language."""
    return source_divergence.source_divergence(documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document abuses somebody."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.toxicity_scores(documents(spark, folder), labels)


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every beginning that the rebuilt conversations share."""
    return prefix_tree.rebuilt_prefixes(spark.read.parquet(f"{folder}/conversations.parquet"))
