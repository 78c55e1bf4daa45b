"""Turns stored documents into packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written and read again before the next begins. All stages but the last return the
columns of the documents. Decisions are made for rows, not for ids: ids may be missing or
repeat. A document that is null or empty fails the quality rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, near_duplicates, packing, pii, quality
from ledgerflow.llm.rows import by_row, choose_rows, number_rows
from ledgerflow.tables import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a rejected host."""
    rows = number_rows(docs)
    return choose_rows(rows, quality.judge_documents(by_row(rows)).filter("kept"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first in the table."""
    rows = number_rows(docs)
    return choose_rows(rows, near_duplicates.group_documents(by_row(rows)).filter("doc_id = component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    rows = number_rows(docs)
    leaks = decontamination.find_leaks(by_row(rows), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return choose_rows(rows, leaks, "left_anti")


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("benchmark decontamination", drop_leaks),
    ("PII", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
