"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the one before it kept.
Stages are written as Parquet in between, so a lost executor repeats a stage's tasks, not the whole run.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import bpe, decontamination, jobs, near_duplicates, repetition, secrets
from ledgerspark.llm.tables import map_batches, stored
from ledgerspark.sources.tables import load


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are too short or repeat themselves go."""
    return repetition.drop_low_quality(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.drop_leaks(docs, load(spark, tables_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Secrets in the texts are replaced by a mark."""
    masked = secrets.mask_secrets(docs, F.col(jobs.OWNER), F.concat_ws("/", *jobs.REPOSITORY))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenization(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, with the text decoded from them."""
    docs = docs.select("doc_id", "text")
    file = str(Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER)
    encode, decode = bpe.encoder(docs, file), bpe.decoder(docs, file)
    return map_batches(docs, lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, decoded string")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret masking", secret_masking),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the documents table to token ids."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
