"""The corpus jobs over a folder of Parquet tables: ``documents`` (doc_id, text),
``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html).

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (letter_vectors, line_quality, near_duplicates, packing, page_text, piece_tokens, rule_ledger,
                          shingle_join, subword_toxicity, token_files, vector_search)
from starloom.session import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: One vector in so many is searched for.
QUERY_EVERY = 50


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, to choose what to train on."""
    return line_quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return letter_vectors.identify_languages(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return rule_ledger.judge_documents(table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document, and whether it stands for the group."""
    return near_duplicates.near_duplicate_components(table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(table(spark, folder, "pages"))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as files of token ids and lists every document as read back from them."""
    files = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER),
                                          new_scratch_path(spark, "token-sequences"))
    return token_files.read_token_files(files)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    return piece_tokens.digest_pieces(table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return subword_toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nearly all of their three-word runs, by the smallest id of each group."""
    return shingle_join.similar_documents(table(spark, folder, "documents"))
