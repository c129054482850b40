"""From raw documents to shuffled training shards.

Each stage takes the documents that the one before it kept, and its result is
written and read back, so a lost executor costs at most part of one stage. To
run it from a shell: ``spark-submit corpus_pipeline.py <data_dir> <out_dir>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from rosterline.llm import decontamination, language_id, mixing, near_duplicates, sharding
from rosterline.llm.common import materialize
from rosterline.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents in a language of the labelled ones; if none has a
    label, all that have a letter."""
    return language_id.in_known_language(docs, language_id.fit(docs))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.one_of_each_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of the words, repeating documents where it is short."""
    return mixing.mixed_documents(docs)


def into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle the mix into 24 shards."""
    return sharding.shuffle_into_shards(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", to_weights),
    ("sharding", into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    sharding.write_shards(run(session, sys.argv[1]), sys.argv[2])
