"""Jobs over message files: phone-backup XML folders and CSV export folders.

These take the folder of files (``backup_root`` / ``export_root``) next to the tables folder, so a
job reads exactly what a user uploaded; see ``sources.backup_xml`` and ``sources.csv_exports`` for
the layouts.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import budgets as B
from ..operators import dashboard as D
from ..operators import maintenance as T
from ..operators import messages as M
from ..operators import series as S
from ..operators.daily_store import DailyTotals
from ..operators.ledger import expenses_only, in_days, normalize_ledger
from ..operators.totals import daily_totals
from ..session import fresh_folder, ledger_folder
from ..sources import csv_exports as C
from ..sources.backup_xml import read_backup_xml, read_mms_xml, read_sms_xml
from ..sources.tables import load
from .maintenance import BACKUPS, UPLOADS, backup_ingest_report, ingest_messages, prepare_payloads
from .stored import ledger_store, stored_budgets
from .reports import AS_OF
from .streams import book_deliveries


def sms_from_files(spark: SparkSession, backup_root: str) -> DataFrame:
    return read_sms_xml(prepare_payloads(spark), backup_root)


def mms_from_files(spark: SparkSession, backup_root: str) -> DataFrame:
    return read_mms_xml(prepare_payloads(spark), backup_root)


def backup_from_files(spark: SparkSession, backup_root: str) -> DataFrame:
    return read_backup_xml(prepare_payloads(spark), backup_root)


def ingest_phone_backups(spark: SparkSession, backup_root: str, tables_dir: str) -> DataFrame:
    """Reads backup XML, parses every message, appends new transactions, and reports per user."""
    messages = read_backup_xml(prepare_payloads(spark), backup_root)
    history = load(spark, tables_dir, "ledger_history")
    return backup_ingest_report(spark, messages, history, ledger_folder(spark))


def _per_upload(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("upload_id").agg(F.count(F.lit(1)).alias(name))


class Exports:
    """The parsed views of one export folder, derived once and shared by the export jobs."""

    def __init__(self, spark: SparkSession, export_root: str):
        prepare_payloads(spark)
        self.rows = C.read_export_rows(spark, export_root)
        self.headers = C.export_headers(self.rows)
        self.records = C.export_records(self.rows, self.headers)
        self.bindings = C.resolve_columns(self.headers)


def messages_csv(spark, export_root):
    return Exports(spark, export_root).records


def resolve_columns(spark, export_root):
    return Exports(spark, export_root).bindings


def upload_errors(spark, export_root):
    """Why exports were rejected; one row for each of them."""
    return C.rejected_exports(Exports(spark, export_root).bindings)


def profile_messages(spark, export_root):
    e = Exports(spark, export_root)
    return C.profile_exports(e.rows, e.headers, e.bindings, e.records)


def preview_rows(spark, export_root, n: int = 10):
    return Exports(spark, export_root).records.filter(F.col("record_no") <= n)


def upload_transactions(spark: SparkSession, exports: Exports, owners: DataFrame) -> DataFrame:
    """The dated transactions found in accepted exports."""
    bound = C.bound_messages(exports.records, exports.bindings).join(owners, "upload_id")
    classified = M.classify_messages(bound, "ts")
    records = (M.records_only(classified, dated=True)
               .select("upload_id", "user_id", F.col("text").alias("original_message"), "date", "amount",
                       "transaction_type", "category", "merchant"))
    # Whatever follows reads these rows several times; the rules run once.
    return T.write_snapshot(records, fresh_folder(spark, "parsed"))


def book_uploads(spark: SparkSession, exports: Exports, owners: DataFrame, store: T.LedgerStore) -> tuple[DataFrame, DataFrame]:
    """Books the transactions found in accepted exports; returns those found and those that were new."""
    records = upload_transactions(spark, exports, owners)
    run_id = store.append(T.new_transactions(records, store), f"{UPLOADS}-{uuid.uuid4().hex}", keep=["upload_id"])
    return records, store.appended(run_id)


def ingest_csv_uploads(spark: SparkSession, export_root: str, uploads: DataFrame, tables_dir: str) -> DataFrame:
    """Per upload: accepted, records, parsed and appended; rejected uploads read no records.

    ``uploads`` gives each upload's owner (``upload_id``, ``user_id``).
    """
    e = Exports(spark, export_root)
    owners = uploads.select("upload_id", "user_id")
    records, appended = book_uploads(spark, e, owners, ledger_store(spark, tables_dir))
    accepted = e.bindings.filter(F.col("accepted")).select("upload_id")
    report = (owners.join(e.bindings.select("upload_id", "accepted"), "upload_id", "left")
              .join(_per_upload(e.records.join(accepted, "upload_id"), "records"), "upload_id", "left")
              .join(_per_upload(records, "parsed"), "upload_id", "left")
              .join(_per_upload(appended, "appended"), "upload_id", "left"))
    return report.select("upload_id", "user_id", F.coalesce("accepted", F.lit(False)).alias("accepted"),
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["records", "parsed", "appended"]])


def analyse_uploads(spark: SparkSession, export_root: str, uploads: DataFrame, tables_dir: str, first_day: str = "2025-01-01",
                    last_day: str = "2025-06-30") -> DataFrame:
    """Each upload's own dashboard: the figures of the transactions found in it that fall within the given days.

    One row for each of ``uploads``. ``status`` says why there are no figures: ``rejected``, ``no_transactions`` or
    ``none_in_window``. The stored ledger plays no part; the owner's budgets, or default ones, count for the health
    score. Why uploads were rejected is written next to the other outputs.
    """
    exports = Exports(spark, export_root)
    T.write_snapshot(C.rejected_exports(exports.bindings), fresh_folder(spark, "rejected-uploads"))
    owners = uploads.select("upload_id", "user_id")
    found = upload_transactions(spark, exports, owners)
    counts = found.groupBy("upload_id").agg(F.count_if(in_days(F.col("date"), first_day, last_day)).alias("transactions"))
    # The reports are keyed by user; here each upload takes the place of one.
    ledger = found.filter(in_days(F.col("date"), first_day, last_day)).select(
        F.col("upload_id").alias("user_id"), "date", F.to_date("date").alias("day"), F.col("amount").cast("double").alias("amount"),
        "transaction_type", "category")
    expenses = expenses_only(ledger)
    daily = daily_totals(expenses)
    limits = B.budget_limits(B.latest_budgets(stored_budgets(spark, tables_dir)), owners.select("user_id").distinct(), defaults=True)
    limits = S.join_users(owners, limits, "left").drop("user_id").withColumnRenamed("upload_id", "user_id")
    status = B.period_status(expenses, limits, last_day)
    health = B.health_score(ledger.select("user_id").distinct(), ledger, expenses, status, S.fill_date_gaps(daily))
    figures = D.dashboard_figures(ledger, expenses, daily, health).withColumnRenamed("user_id", "upload_id")
    rows = (owners.join(exports.bindings.select("upload_id", "accepted"), "upload_id", "left").join(counts, "upload_id", "left")
            .join(figures, "upload_id", "left"))
    outcome = (F.when(~F.coalesce("accepted", F.lit(False)), "rejected").when(F.col("transactions").isNull(), "no_transactions")
               .when(F.col("transactions") == 0, "none_in_window").otherwise("analysed"))
    return rows.select("upload_id", "user_id", outcome.alias("status"), F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"), *D.FIGURES)


def book_all(spark: SparkSession, messages: DataFrame, export_root: str, uploads: DataFrame, landing: str, tables_dir: str,
             booked: Callable[[T.LedgerStore], None] = lambda store: None) -> T.LedgerStore:
    """Books backup ``messages``, uploaded exports and pushed deliveries into one ledger; calls ``booked`` after each of the three.

    Each batch is compared with the ledger as the one before left it, so a second run books nothing. Why uploads
    were rejected is written next to the other outputs.
    """
    store = ledger_store(prepare_payloads(spark), tables_dir)
    ingest_messages(spark, messages, store.base, store.root)
    booked(store)
    exports = Exports(spark, export_root)
    T.write_snapshot(C.rejected_exports(exports.bindings), fresh_folder(spark, "rejected-uploads"))
    book_uploads(spark, exports, uploads.select("upload_id", "user_id"), store)
    booked(store)
    book_deliveries(spark, landing, store)
    booked(store)
    return store


def incremental_daily_totals(spark: SparkSession, messages: DataFrame, export_root: str, uploads: DataFrame, landing: str, tables_dir: str) -> DataFrame:
    """Books all sources (see ``book_all``) and keeps the stored daily totals up to date from what each batch booked.

    Returns the totals. The spending forecasts and the budget status that follow from them are written next to the other outputs.
    """
    store = book_all(spark, messages, export_root, uploads, landing, tables_dir, lambda store: DailyTotals(store).update())
    daily = DailyTotals(store).daily()
    T.write_snapshot(S.forecast_spend(daily), fresh_folder(spark, "forecasts"))
    budgets = stored_budgets(spark, tables_dir)
    limits = B.budget_limits(B.latest_budgets(budgets), B.report_users(daily, budgets))
    T.write_snapshot(B.period_status(daily, limits, AS_OF), fresh_folder(spark, "budget-status"))
    return daily


def refresh_ledger_reports(spark: SparkSession, messages: DataFrame, export_root: str, uploads: DataFrame, landing: str, tables_dir: str) -> DataFrame:
    """Books all sources (see ``book_all``), then reports on the grown ledger per user.

    The counts say how many rows of the ledger came from each source.
    """
    store = book_all(spark, messages, export_root, uploads, landing, tables_dir)
    ledger = store.ledger()
    if "run" not in ledger.columns:
        ledger = ledger.withColumn("run", F.lit(None).cast("string"))
    rows = normalize_ledger(ledger, "run")

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("transaction_type") == kind, F.col("amount"))), F.lit(0.0))

    return rows.groupBy("user_id").agg(
        *[F.count_if(F.coalesce(F.startswith(F.col("run"), F.lit(source + "-")), F.lit(False))).alias(name)
          for source, name in ((BACKUPS, "from_backups"), (UPLOADS, "from_uploads"), ("stream", "from_deliveries"))],
        F.count(F.lit(1)).alias("transactions"), total("Expense").alias("expenses"), total("Income").alias("income"),
        F.to_date(F.min("date")).alias("first_day"), F.to_date(F.max("date")).alias("last_day"))
