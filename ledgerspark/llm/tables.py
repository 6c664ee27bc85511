"""Running numpy steps on the executors, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.session import fresh_folder

#: Ids are told apart by this many hash buckets, which bounds what is broadcast (a few MB).
ID_BUCKETS = 1 << 18
PACKAGE = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of computing ``df`` again, also after an executor is lost.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, step: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow(step, schema)``, with this package sent along to the executors once per application."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        folder = tempfile.mkdtemp(prefix="package-")
        context.addPyFile(shutil.make_archive(f"{folder}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name))
        _shipped.add(context.applicationId)
    return df.mapInArrow(step, schema)


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose ``doc_id`` may be in ``ids (doc_id)``, and those that are surely not.

    Only the first part, which holds all matches and few others, then needs a join that moves its texts.
    """
    bucket = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_BUCKETS)).alias("_bucket")
    used = F.broadcast(ids.select(bucket).distinct())
    same = F.pmod(F.xxhash64(docs["doc_id"].cast("long")), F.lit(ID_BUCKETS)) == used["_bucket"]
    return docs.join(used, same, "left_semi"), docs.join(used, same, "left_anti")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids (doc_id)``."""
    possible, others = split_by_ids(docs, ids)
    return others.union(possible.join(ids, "doc_id", "left_anti"))
