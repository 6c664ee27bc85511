"""Ingestion and table-maintenance jobs.

Every job that writes does so below a fresh folder of the shared checkpoint root
(``spark.checkpoint.dir``), so runs never overwrite each other and a lost executor only costs a
retried task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import ledger_date
from ..operators import budgets as B
from ..operators import maintenance as T
from ..operators import messages as M
from ..operators import reparse as R
from ..session import fresh_folder, ledger_folder, prepare
from ..sources.payloads import normalize_payloads as decode_payloads
from ..sources.tables import load, spread
from .stored import ledger_store, replace_budgets, stored_budgets

#: How the ids of runs start that backups and uploads appended; those of streams start with ``stream``.
BACKUPS, UPLOADS = "backups", "uploads"


def prepare_payloads(spark: SparkSession) -> SparkSession:
    """Payloads and exports may repeat a key; the last value wins."""
    prepare(spark).conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


def ingest_messages(spark: SparkSession, messages: DataFrame, ledger_history: DataFrame, store_root: str,
                    dedupe_batch: bool = False) -> dict[str, DataFrame]:
    """Parses ``messages`` (``backup_messages`` columns) and appends the new transactions to the store.

    Returns the classified messages (written once, every count branches from them), the dated
    records, the ledger as it was before, and the rows appended by this run.
    """
    classified = T.write_snapshot(M.classify_messages(M.with_message_time(spread(messages))), fresh_folder(spark, "messages"))
    records = (classified.filter(F.col("path").isNotNull())
               .select("user_id", "backup_file", F.col("text").alias("original_message"), "sender", "date",
                       "amount", "transaction_type", "category", "merchant"))
    dated = records.filter(F.col("date").isNotNull() & F.col("amount").isNotNull())
    store = T.LedgerStore(spark, store_root, ledger_history)
    before = store.ledger()
    _, appended = T.append_new_transactions(dated, store, dedupe_batch, f"{BACKUPS}-{uuid.uuid4().hex}")
    return {"classified": classified, "parsed": dated, "before": before, "appended": appended}


def _count_by_user(df: DataFrame | None, name: str, spark: SparkSession) -> DataFrame:
    if df is None:
        return spark.createDataFrame([], f"user_id string, {name} bigint")
    return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))


def backup_ingest_report(spark: SparkSession, messages: DataFrame, ledger_history: DataFrame,
                         store_root: str) -> DataFrame:
    """Per user with messages: messages read, dated records parsed, rows appended, stored rows after."""
    out = ingest_messages(spark, messages, ledger_history, store_root)
    n_msg = out["classified"].groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("path").isNotNull() & F.col("date").isNotNull() & F.col("amount").isNotNull())
        .alias("parsed"))
    appended = _count_by_user(out["appended"], "appended", spark)
    stored = _count_by_user(out["before"], "stored_before", spark)
    report = n_msg.join(appended, "user_id", "left").join(stored, "user_id", "left")
    return report.select(
        "user_id", "messages", "parsed", F.coalesce("appended", F.lit(0)).cast("bigint").alias("appended"),
        (F.coalesce("stored_before", F.lit(0)) + F.coalesce("appended", F.lit(0))).cast("bigint").alias("stored_after"))


# --- jobs over the tables folder -------------------------------------------------------------

def append_new_transactions(spark, tables_dir):
    """Appends the parsed backup transactions not yet stored; returns the appended rows and writes their number per user."""
    prepare(spark)
    messages = M.backup_messages(load(spark, tables_dir, "phone_backup"))
    out = ingest_messages(spark, messages, load(spark, tables_dir, "ledger_history"), ledger_folder(spark))
    T.write_snapshot(_count_by_user(out["appended"], "appended", spark), fresh_folder(spark, "appended-per-user"))
    return out["appended"].select(*T.APPENDED_COLUMNS)


def ingest_report(spark, tables_dir):
    """Per user in the batch or the ledger: rows parsed, stored before, stored after appending."""
    prepare(spark)
    history = load(spark, tables_dir, "ledger_history")
    messages = M.backup_messages(load(spark, tables_dir, "phone_backup"))
    out = ingest_messages(spark, messages, history, ledger_folder(spark))
    parsed = _count_by_user(out["parsed"], "parsed", spark)
    before = _count_by_user(out["before"], "stored_before", spark)
    appended = _count_by_user(out["appended"], "appended", spark)
    users = parsed.select("user_id").unionByName(before.select("user_id")).distinct()
    report = users.join(parsed, "user_id", "left").join(before, "user_id", "left").join(appended, "user_id", "left")
    return report.select(
        "user_id", F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed"),
        F.coalesce("stored_before", F.lit(0)).cast("bigint").alias("stored_before"),
        (F.coalesce("stored_before", F.lit(0)) + F.coalesce("appended", F.lit(0))).cast("bigint").alias("stored_after"))


def latest_budgets(spark, tables_dir):
    """Current budget row per user and period, written as a new snapshot."""
    latest = B.latest_budgets(load(prepare(spark), tables_dir, "stored_budgets"))
    return T.write_snapshot(latest, fresh_folder(spark, "budgets"))


def upsert_budgets(spark, tables_dir):
    """Stored budgets with the requested changes applied, written as a new snapshot."""
    latest = B.latest_budgets(load(prepare(spark), tables_dir, "stored_budgets"))
    updated = T.upsert_budgets(latest, load(spark, tables_dir, "budget_requests"))
    return T.write_snapshot(updated, fresh_folder(spark, "budgets"))


def purge_users(spark, tables_dir):
    """Removes the requested users from the ledger, appended transactions included, and from the budgets.

    Writes new snapshots of both, which reports read where a shared ledger folder is set."""
    store, budgets = ledger_store(spark, tables_dir), stored_budgets(spark, tables_dir)
    users = load(spark, tables_dir, "purge_requests")
    report, _, kept_budgets = T.purge_users(users, store.ledger(), budgets)
    store.rewrite(lambda ledger: T.purge_users(users, ledger, budgets)[1])
    replace_budgets(spark, kept_budgets)
    return report


def ledger_by_month(spark, tables_dir):
    """Rewrites the ledger with one folder for each month and few files in it; returns each month's rows and dates."""
    table = ledger_store(spark, tables_dir).rewrite()
    date = ledger_date(F.col("date"))
    return table.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"), F.min(date).alias("first_date"), F.max(date).alias("last_date"))


def dedupe_ledger(spark, tables_dir):
    """Removes transactions that were booked more than once from the ledger; returns the removed rows."""
    store = ledger_store(spark, tables_dir)
    removed = T.write_snapshot(T.repeated_bookings(store.ledger()), fresh_folder(spark, "repeats"))
    store.rewrite(lambda ledger: ledger.join(removed.select("id"), "id", "left_anti").select(ledger.columns))
    return removed


def reparse_ledger(spark, tables_dir):
    """Parses every stored transaction's message again and corrects the ledger; returns each row's outcome.

    A second run changes nothing, unless the text rules have changed since."""
    parsed = []

    def correct(ledger: DataFrame) -> DataFrame:
        parsed.append(T.write_snapshot(R.parse_again(spread(ledger)), fresh_folder(spark, "reparsed")))
        return R.corrected_ledger(R.with_outcome(parsed[0]))

    ledger_store(spark, tables_dir).rewrite(correct)
    outcomes = R.with_outcome(parsed[0])
    return outcomes.select("stored.id", "stored.user_id", "outcome", "date", "amount", "transaction_type", "category", "merchant", "changed_fields")


def normalize_payloads(spark, tables_dir):
    deliveries = load(prepare_payloads(spark), tables_dir, "webhook_deliveries")
    return decode_payloads(deliveries).drop("arrived_at")
