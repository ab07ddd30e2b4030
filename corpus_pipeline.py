"""From raw documents to token files, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps
with the columns of ``docs``; the last returns what the token files hold.
:func:`run` writes every stage's result before the next one reads it.

Defined results for unusual rows are those of the operators: documents without
a letter go in the first stage, and an empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichkit.llm import contamination, language, mixing, queries, simhash
from enrichkit.llm.tables import table
from enrichkit.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; profiles are learned from the labelled documents."""
    return language.keep_identified(docs, language.learn_profiles(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    return contamination.drop_contaminated(docs, table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take whole documents so that sources stand in their target proportion, repeated up to three times."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the documents as token files and list what these hold."""
    return queries.encode_documents(spark, docs)


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the documents in the token files."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
