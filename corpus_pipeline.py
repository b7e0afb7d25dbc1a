"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage reads what the one before it kept, from Parquet, and its decisions take effect:

1. language: learn languages from the labelled documents and drop those in none of them;
2. near duplicates: keep one document of each group of similar ones;
3. benchmark: drop documents that contain a benchmark item;
4. secrets: mask passwords, keys and tokens in the texts;
5. packing: cut and pack the documents' tokens into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.decontamination import without_benchmark_items
from clicktrail.llm.language_id import learned_languages, train_profiles
from clicktrail.llm.near_duplicates import near_duplicates
from clicktrail.llm.packing import pack_documents
from clicktrail.llm.secrets import mask_secrets
from clicktrail.llm.storage import stored
from clicktrail.sources.tables import read_table


def in_a_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those that are not in a learned language.

    How near a text has to be is learned from the labelled documents too.  A document whose
    ``lang`` is null gets the predicted one.
    """
    found = learned_languages(docs, train_profiles(docs, limits=True)).where("learned")
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.select(*(lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near duplicates: that with the smallest id, if any has one.

    Rows are told apart by a key of their own, as ids can be missing or repeated.
    """
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed_documents")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    ids = keyed.select("key", "row.doc_id").join(groups.select(F.col("doc_id").alias("key"), "component_id"), "key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "key")).alias("first")
    kept = ids.groupBy("component_id").agg(first).select("first.key")
    return keyed.join(kept, "key", "left_semi").select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    return without_benchmark_items(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", in_a_known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``, each written before the next begins."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus_{name.replace(' ', '_')}")
    return docs
