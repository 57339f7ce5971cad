"""Runnable corpus jobs: each takes a Spark session and the folder of tables and returns its result.

Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm import (exact_dedup, language, mixing_lm, packing, sanitize, set_join, token_files, trie_bpe,
                           url_filter, vector_search, warc)
from courtlake.llm.blocks import documents

SEPARATOR_ID = 49407  # <|endoftext|> of the vocabulary below
ARCHIVE_DATE = "2025-01-01T00:00:00Z"
URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(parts: int):
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack(documents(spark, source_dir), vocabulary())


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the documents hold personal data."""
    return sanitize.find_personal_data(documents(spark, source_dir))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document is to a model of the others; fold 2 of 7 is held out."""
    return mixing_lm.score(documents(spark, source_dir).withColumn("held_out", fold(7) == 2))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents' token counts, read off flat token files."""
    return token_files.document_token_counts(documents(spark, source_dir), vocabulary(), SEPARATOR_ID)


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """The web pages written to WARC archives and read back."""
    return warc.archive_pages(spark.read.parquet(f"{source_dir}/pages.parquet"), ARCHIVE_DATE)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums of the documents' token ids and of the text decoded from them."""
    return trie_bpe.encode_documents(documents(spark, source_dir), vocabulary())


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents' languages, learnt from the labels of three folds of four."""
    docs = documents(spark, source_dir)
    found = language.detect(docs, language.learn(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "lang_spans")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return set_join.similar_groups(documents(spark, source_dir), words=4, similarity=85)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return vector_search.top_k(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id % 20 = 0")


def identical_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of identical documents stays."""
    return exact_dedup.mark_copies(documents(spark, source_dir))


def judged_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages' addresses are allowed, by rules and a classifier that learns from them."""
    return url_filter.judge_by_rules(spark.read.parquet(f"{source_dir}/pages.parquet"), URL_RULES)
