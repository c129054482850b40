"""One function per named job: ``(spark, data_dir)`` to its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from . import (decontamination, fingerprints, language_id, language_model, lexical_search, mixing, near_duplicates,
               perspectives, quality_rules, repeated_text, sharding, token_counts)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edits."""
    return decontamination.benchmark_leaks(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "benchmark"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return perspectives.rotate(read_table(spark, data_dir, "conversations"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of every document; by default with the byte-level BPE of
    50,000 entries in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), path)


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeated_text.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document with the counts behind it."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 24 shuffled shards."""
    return sharding.shard_manifest(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return mixing.mixture_plan(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.language_predictions(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by word counts and by the recurrent model."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.ranked_documents(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "benchmark"))


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the component it belongs to."""
    return fingerprints.fingerprint_classes(read_table(spark, data_dir, "documents"))
