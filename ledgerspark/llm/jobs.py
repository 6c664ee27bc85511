"""The corpus operators applied to a folder of tables, each with its production settings.

Every job takes ``(spark, tables_dir)`` and covers the whole of its table.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (bpe, chat, clustering, decontamination, hard_negatives, licenses, near_duplicates, quality_model, repetition, secrets,
                             sharding, toxicity, url_rules)
from ledgerspark.llm.tables import map_batches
from ledgerspark.sources.tables import load

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 40
GOOD_SCORE, TOXIC_SCORE = 0.7, 0.3
CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED = 40, 5, 2
#: Rows whose id this divides are anchors of hard-negative mining.
ANCHOR_EVERY = 100
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Each source owns its documents; those in one language form a repository.
OWNER, REPOSITORY = "source", ("source", "lang")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by pattern, all spans, and a digest of the pattern matches."""
    found = secrets.find_secrets(load(spark, tables_dir, "documents"), F.col(OWNER), F.concat_ws("/", *REPOSITORY))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, cuts = batch["ids"].flatten().to_numpy().astype("<u4"), [0]
        for size in batch["ids"].value_lengths().to_pylist():
            cuts.append(cuts[-1] + size)
        yield pa.record_batch([
            batch["doc_id"], batch["ids"].value_lengths().cast(pa.int64()),
            pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.string()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in batch["decoded"].to_pylist()], pa.string()),
        ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text encoded and decoded again: token count, and digests of the ids and of the decoded text."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    file = str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER)
    encode, decode = bpe.encoder(docs, file), bpe.decoder(docs, file)
    return map_batches(docs, lambda batches: _digest(decode(encode(batches))),
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the passage and its score."""
    return decontamination.find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Conversations formatted and read back: their turns, the text under the loss mask, and digests of both."""
    formatted = chat.format_turns(chat.canonical_turns(chat.records_of_rows(rows)))
    turns, learned = chat.read_turns(F.col("formatted")), chat.read_learned(F.col("formatted"), F.col("loss_spans"))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("_turns", turns).withColumn("_learned", learned).select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicates.near_duplicate_groups(load(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol, line and repetition figures of every document, and the verdict."""
    return repetition.judge_repetition(load(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, by site rules or by rules mined from the URLs they decide."""
    return url_rules.judge_urls(load(spark, tables_dir, "pages"), SITE_RULES)


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, so that each shard has the sources in proportion."""
    text = F.coalesce("text", F.lit(""))
    docs = load(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from a model fitted on three quarters of the labels."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = load(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score_documents(docs, quality_model.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or granted in documents."""
    return licenses.find_licenses(load(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, its squared distance, the inertias, and a digest of the centroid."""
    vectors = load(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return clustering.cluster_vectors(vectors, CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def hard_negatives_of(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for one in a hundred of ``embeddings (vec_id, label, embedding)``, against all of them."""
    vectors = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % ANCHOR_EVERY == 0)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from a network fitted on three quarters of the labels."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = load(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_documents(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
