"""From raw documents to tokens, in stages that each work on what the one before it kept.

STAGES lists them. Each takes (spark, docs, folder), where `docs` has the columns of the table
`documents` and `folder` holds `labels`, and returns the documents to go on with; the last
returns token ids. `run` writes each stage's result to shared storage and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import bpe, mixing, near_duplicates, quality_rules, toxicity
from strata.llm.common import cut, read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return quality_rules.drop_low_quality(docs, quality_rules.learn(docs, read_table(spark, folder, "labels")))


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.drop_toxic(docs, toxicity.learn(docs, read_table(spark, folder, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents until sources have their target weights, in random order."""
    return mixing.mix_sources(docs, mixing.repetition_rates(docs), copy_column=None)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; the vocabulary comes from the folder that TOKENIZER_DIR names."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_harmless),
    ("near-duplicates", keep_distinct),
    ("source mixture", balance_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents`: the token ids of the documents that are left."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
