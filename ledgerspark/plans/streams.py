"""Streaming jobs over a landing folder of pushed-message deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import budgets as B
from ..operators.alerts import ALERT_SCHEMA, limit_crossings
from ..operators.daily_store import DailyTotals
from ..operators.maintenance import LedgerStore
from ..operators.store import folders_in
from ..session import fresh_folder, ledger_folder
from ..sources.tables import load
from ..streaming import webhook as W
from .maintenance import prepare_payloads
from .stored import ledger_store, stored_budgets


def book_deliveries(spark: SparkSession, landing: str, store: LedgerStore, checkpoint: str | None = None, files_per_batch: int = 4,
                    booked: Callable[[str], None] | None = None) -> str:
    """Runs the booking stream over everything landed so far; returns the id of the stream.

    With the ``checkpoint`` of an earlier run only what has landed since is read. Without one all deliveries are
    read again, and those already booked add nothing. ``booked`` is called with the id of each run.
    """
    query = W.start_ingest(prepare_payloads(spark), landing, store, checkpoint or fresh_folder(spark, "stream"), files_per_batch, booked=booked)
    query.awaitTermination()
    return query.id


def stream_ingest(spark: SparkSession, landing: str, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Books everything landed so far into the ledger that ingestion shares; returns the rows that this stream appended."""
    store = LedgerStore(spark, ledger_folder(spark), load(spark, tables_dir, "ledger_history"))
    return W.streamed_rows(store, book_deliveries(spark, landing, store, checkpoint))


def stream_budget_alerts(spark: SparkSession, landing: str, tables_dir: str, checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Books everything landed so far and appends an alert to ``output`` whenever an expense brings a budget to its limit.

    Returns all alerts in ``output``. What was spent before comes from the daily totals, so a batch does not read the
    old ledger. The alerts of a batch lie in a folder named after its run, which a replayed batch writes again; with
    the ``checkpoint`` and ``output`` of an earlier run, a restart neither loses nor repeats an alert.
    """
    output = output or fresh_folder(spark, "alerts")
    store = ledger_store(prepare_payloads(spark), tables_dir)
    totals, budgets = DailyTotals(store), stored_budgets(spark, tables_dir)
    limits = B.budget_limits(B.latest_budgets(budgets), budgets.select("user_id").filter("user_id IS NOT NULL").distinct())

    def raise_alerts(run: str) -> None:
        totals.update(except_run=run)
        earlier = totals.by_run().filter(F.col("run") != run)
        limit_crossings(store.appended(run), earlier, limits).write.mode("overwrite").parquet(f"{output}/run={run}")

    book_deliveries(spark, landing, store, checkpoint, booked=raise_alerts)
    if not folders_in(spark, output):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(output).drop("run")


def ingest_receipts(spark: SparkSession, landing: str, files_per_batch: int = 4) -> DataFrame:
    """Runs the receipt stream over everything landed so far; returns the receipts written."""
    prepare_payloads(spark)
    root = fresh_folder(spark, "receipts")
    query = W.start_receipts(spark, landing, f"{root}/out", f"{root}/checkpoint", files_per_batch)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out").select(*W.RECEIPT_COLUMNS)
