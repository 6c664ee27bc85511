"""Shards that all carry the mixture of the sources: proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. A row's fractional rank, its place
in the source divided by the source's size, spreads every source evenly over 0 to 1. Ordered by it,
any stretch of rows holds each source in proportion, so equal cuts are the shards.

No sort holds a whole source or the whole table. Rows are ranked inside small buckets of the value
they are ordered by, and the sizes of the earlier buckets are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stored

#: Rows that one bucket holds on average.
BUCKET_ROWS = 20_000


def ranked(rows: DataFrame, key: Column, order: list[str], groups: list[str], buckets: int, into: str) -> DataFrame:
    """``rows`` with their zero-based rank by ``key`` (0 up to 1), then ``order``, inside each of ``groups``."""
    rows = rows.withColumn("_key", key).withColumn("_bucket", F.floor(F.col("_key") * buckets))
    sizes = rows.groupBy(*groups, "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy("_key", *order)
    return (rows.withColumn("_place", F.row_number().over(inside) - 1).join(offsets, [*groups, "_bucket"])
            .withColumn(into, F.col("_before") + F.col("_place")).drop("_key", "_bucket", "_place", "_before"))


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``docs (doc_id, source, ...)`` with ``shard`` and its place there in ``slot``; both count from 0.

    Shard sizes differ by at most one row, and the rows of a source in a shard by about one from its
    share. All columns are kept, but for earlier ones of these two names; pass only those needed, since rows are
    shuffled. Null sources are a source of their own. Rows that agree in doc_id and source are in a fixed order only if they are
    equal in all columns.
    """
    total = docs.count()
    buckets = total // BUCKET_ROWS + 1
    kept = [c for c in docs.columns if c not in ("shard", "slot", "doc_id")]
    rows = docs.select("doc_id", F.struct(*kept).alias("_row"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"))
    sizes = rows.groupBy("_source").agg(F.count("*").alias("_rows"))
    shuffled = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    rows = ranked(rows, shuffled, ["doc_id"], ["_source"], buckets, "_rank").join(sizes, "_source")
    rows = stored(rows.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_rows")).drop("_rank", "_rows"), "shares")
    rows = ranked(rows, F.col("_share"), ["_source", "doc_id"], [], buckets, "_at")
    shard = F.expr(f"(_at * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {max(total, 1)}L + {shards - 1}L) div {shards}L")
    return (rows.withColumn("shard", shard).withColumn("slot", F.col("_at") - first)
            .select(*[F.col("doc_id") if c == "doc_id" else F.col("_row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")],
                    F.col("shard").cast("int"), "slot"))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write ``docs`` with all columns below the new folder ``path``, one ``shard=<n>`` folder per shard."""
    placed = assign_shards(docs.select("doc_id", "source"), shards, seed).drop("source")
    docs.join(placed, "doc_id").repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
