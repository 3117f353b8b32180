"""From raw documents to packed training sequences.

Documents that break the quality rules go, then those that the quality model rejects, then
all but one of each group of near duplicates. What is left is packed into sequences.
Each stage's result is written as Parquet and read again, so a lost executor costs
no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import jobs, line_quality, near_duplicates, packing, rule_ledger
from starloom.llm.rows import materialise

#: Share of common five-word runs from which one of two documents is enough to train on.
NEAR_DUPLICATE_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current rule policy."""
    return rule_ledger.keep_documents(docs)


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model finds good. It learns from the raw table, where bad examples still are."""
    return line_quality.keep_good_documents(docs, jobs.table(spark, sf_dir, "documents"), jobs.table(spark, sf_dir, "labels"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, NEAR_DUPLICATE_PERCENT)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document's place in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.BYTE_TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_model", quality_model),
    ("near_duplicate_removal", near_duplicate_removal),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
