"""Daily spending totals that are kept up to date from what is booked, so that reports need not read the old ledger.

Below the ledger's folder, ``daily-totals/<table>/run=<run>/`` holds the totals of one appended run, and
``run=table`` those of the table that the ledger starts from. A run's totals are written once, from its own rows.
When the ledger is rewritten (a purge, removed repeats, a new layout), its new snapshot starts new totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ledger import expenses_only, normalize_ledger
from .store import LedgerStore, cents, folders_in

#: ``cents`` sums the amounts after rounding each to the cent, as budgets count them.
TOTALS_SCHEMA = "user_id string, day date, amount double, expenses bigint, cents decimal(28,2), run string"
TABLE = "table"


def expense_totals(rows: DataFrame) -> DataFrame:
    """``user_id, day, amount, expenses, cents`` of stored ledger rows, for each ``run``; days without expenses are absent."""
    expenses = expenses_only(normalize_ledger(rows, "run"))
    return expenses.groupBy("run", "user_id", F.to_date("date").alias("day")).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("expenses"), F.sum(cents(F.col("amount"))).cast("decimal(28,2)").alias("cents"))


class DailyTotals:
    """The daily totals of ``store``."""

    def __init__(self, store: LedgerStore):
        self.store = store

    def _folder(self, table: str) -> str:
        return f"{self.store.root}/daily-totals/{table.replace('=', '-')}"

    def update(self, except_run: str | None = None) -> None:
        """Takes in every run that the totals do not hold yet, reading only the rows of these runs.

        A run that is still being written, or may be written again, is left out by ``except_run``. A job that
        fails on the way leaves each run either in the totals or out of them, so the next update completes them.
        """
        table, runs = self.store.origins()
        root = self._folder(table)
        known = {f.removeprefix("run=") for f in folders_in(self.store.spark, root)}
        if TABLE not in known:
            rows = self.store.rows_of([table])
            if rows is not None:
                self._write(rows.withColumn("run", F.lit(TABLE)), root)
        new = [r for r in runs if r.removeprefix("ingest=") not in known | {except_run}]
        if new:
            self._write(self.store.rows_of(new), root)

    def _write(self, rows: DataFrame, root: str) -> None:
        expense_totals(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(root)

    def by_run(self) -> DataFrame:
        """The totals as stored: one row for each run, user and day."""
        spark, root = self.store.spark, self._folder(self.store.origins()[0])
        if not any(f.startswith("run=") for f in folders_in(spark, root)):
            return spark.createDataFrame([], TOTALS_SCHEMA)
        return spark.read.schema(TOTALS_SCHEMA).parquet(root)

    def daily(self) -> DataFrame:
        """``user_id, day, amount, expenses``: the input of the series, forecasts and budget reports."""
        return self.by_run().groupBy("user_id", "day").agg(F.sum("amount").alias("amount"), F.sum("expenses").alias("expenses"))
