"""Turn raw documents into a training mix, stage by stage.

Each stage takes the documents that the one before kept, and its result is written
and read back before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.llm.decontamination import remove_passages
from cadence.llm.language_id import keep_known_languages
from cadence.llm.near_duplicates import keep_one_of_each
from cadence.llm.personal_data import redact
from cadence.llm.source_mix import mix_documents
from cadence.llm.stored import stored
from cadence.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that read like none of the labelled languages."""
    return keep_known_languages(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that are mostly benchmark."""
    return remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its share of words."""
    return mix_documents(docs)


STAGES = [
    ("known languages", known_languages),
    ("distinct documents", distinct_documents),
    ("without benchmark", without_benchmark),
    ("without personal data", without_personal_data),
    ("mixed sources", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
