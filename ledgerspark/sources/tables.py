"""Loading the input tables: one Parquet dataset per table name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["phone_backup", "csv_uploads", "webhook_deliveries", "ledger_history", "stored_budgets",
          "budget_requests", "labelled_messages", "purge_requests"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``tables_dir``; columns are pruned and filters pushed by the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over all cores if its files make only a few tasks.

    For steps that cost far more than moving the rows, such as the text rules. The rows of a small
    table may all lie in one row group, which a single task reads; a large table stays as it is.
    """
    tasks = 2 * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks) if df.rdd.getNumPartitions() <= tasks else df
