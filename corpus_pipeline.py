"""From raw documents to packed training sequences.

STAGES lists the steps in order.  Each takes the documents that the one before it
kept and returns those to keep, all columns as in the documents table; the last
returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm import exact_dedup, language, packing, sanitize, set_join
from courtlake.llm.blocks import documents, stored
from courtlake.llm.jobs import vocabulary


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops texts without a recognisable language."""
    return language.keep_identified(docs, language.learn(docs))


def drop_identical(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one of identical texts."""
    return exact_dedup.drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one of each group of near copies: 80 % of their five-word shingles in common."""
    return set_join.keep_one_of_each_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces personal data and the terms that disclose it."""
    clean = sanitize.sanitize(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs what is left into sequences of 4096 tokens."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_identical", drop_identical),
    ("drop_similar", drop_similar),
    ("replace_personal_data", replace_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents table, storing what each one returns."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
