"""The ledger and the budgets as they stand now: the given tables, or what jobs have made of them in the shared ledger folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.maintenance import write_snapshot
from ..operators.store import LedgerStore, folders_in
from ..session import LEDGER_SETTING, fresh_folder, ledger_folder, prepare
from ..sources.tables import load


def ledger_store(spark: SparkSession, tables_dir: str) -> LedgerStore:
    """The store that ingestion and upkeep write to, starting from the ``ledger_history`` table."""
    return LedgerStore(prepare(spark), ledger_folder(spark), load(spark, tables_dir, "ledger_history"))


def stored_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger, with all changes where a folder for them is set."""
    if spark.conf.get(LEDGER_SETTING, None):
        return ledger_store(spark, tables_dir).ledger()
    return load(prepare(spark), tables_dir, "ledger_history")


def _budget_versions(spark: SparkSession) -> tuple[str | None, list[str]]:
    folder = spark.conf.get(LEDGER_SETTING, None)
    root = folder and f"{folder.rstrip('/')}/budgets"
    return root, [v for v in folders_in(spark, root) if "_SUCCESS" in folders_in(spark, f"{root}/{v}")] if root else []


def stored_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored budgets; the latest version in the shared folder, if there is one."""
    root, versions = _budget_versions(spark)
    return spark.read.parquet(f"{root}/{versions[-1]}") if versions else load(prepare(spark), tables_dir, "stored_budgets")


def replace_budgets(spark: SparkSession, budgets: DataFrame) -> DataFrame:
    """Writes ``budgets`` as the version that reports read from now on; without a shared folder, to a fresh one."""
    root, versions = _budget_versions(spark)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 1
    return write_snapshot(budgets, f"{root}/version-{number:09d}" if root else fresh_folder(spark, "budgets"))
