"""Ledger reports over the stored ledger (``ledger_history``) and budgets (``stored_budgets``).

Each job reads only the columns it needs; the cleaned ledger is derived once per job and every
report branches from it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import anomalies as N
from ..operators import budgets as B
from ..operators import exports as X
from ..operators import ledger as L
from ..operators import series as S
from ..operators import totals as T
from ..operators.dashboard import dashboard_figures
from ..session import fresh_folder
from .stored import stored_budgets, stored_ledger

#: Report parameters: the clock, the query range, the analysis window and the saved search.
AS_OF = "2025-06-30"
QUERY_START, QUERY_END = "2025-01-01", "2025-03-31"
WINDOW_MIN_AMOUNT = 100.0
SEARCH = {"category": "Food", "transaction_type": "Expense", "merchant_search": "cafe"}


def _ledger(spark, tables_dir) -> DataFrame:
    return L.ledger_rows(stored_ledger(spark, tables_dir))


def _expenses(spark, tables_dir) -> DataFrame:
    return L.expenses_only(_ledger(spark, tables_dir))


def _daily(spark, tables_dir) -> DataFrame:
    return T.daily_totals(_expenses(spark, tables_dir))


def _ledger_out(df: DataFrame) -> DataFrame:
    return df.select(*L.LEDGER_COLUMNS)


# --- ledger ----------------------------------------------------------------------------------

def normalize_ledger(spark, tables_dir):
    return L.normalize_ledger(stored_ledger(spark, tables_dir))


def expenses_only(spark, tables_dir):
    return _ledger_out(_expenses(spark, tables_dir))


def query_ledger(spark, tables_dir):
    return L.query_ledger(stored_ledger(spark, tables_dir), QUERY_START, QUERY_END)


def analysis_window(spark, tables_dir):
    history = L.prune_stored_dates(stored_ledger(spark, tables_dir), [(QUERY_START, QUERY_END)])
    return _ledger_out(L.analysis_window(L.ledger_rows(history), QUERY_START, QUERY_END, WINDOW_MIN_AMOUNT))


def search_ledger(spark, tables_dir):
    return _ledger_out(L.search_ledger(_ledger(spark, tables_dir), **SEARCH))


def latest_transactions(spark, tables_dir):
    return L.latest_transactions(_ledger(spark, tables_dir), 100)


def sort_ledger(spark, tables_dir):
    return L.sort_ledger(_ledger(spark, tables_dir), "amount")


# --- totals ----------------------------------------------------------------------------------

def daily_totals(spark, tables_dir):
    return _daily(spark, tables_dir)


def weekly_totals(spark, tables_dir):
    return T.weekly_totals(_expenses(spark, tables_dir))


def monthly_totals(spark, tables_dir):
    return T.monthly_totals(_expenses(spark, tables_dir))


def category_totals(spark, tables_dir):
    return T.category_totals(_ledger(spark, tables_dir))


def monthly_category_trend(spark, tables_dir):
    return T.monthly_category_trend(_ledger(spark, tables_dir))


def spending_summary(spark, tables_dir):
    return T.spending_summary(_ledger(spark, tables_dir))


def ledger_kpis(spark, tables_dir):
    return T.ledger_kpis(_ledger(spark, tables_dir))


def filtered_totals(spark, tables_dir):
    return T.filtered_totals(_ledger(spark, tables_dir), **SEARCH)


def distinct_categories(spark, tables_dir):
    return T.distinct_categories(_ledger(spark, tables_dir))


# --- series ----------------------------------------------------------------------------------

def fill_date_gaps(spark, tables_dir):
    return S.fill_date_gaps(_daily(spark, tables_dir))


def rolling_average(spark, tables_dir):
    return S.rolling_average(_daily(spark, tables_dir))


def average_daily_spend(spark, tables_dir):
    ledger = _ledger(spark, tables_dir)
    users = ledger.select("user_id").distinct()
    return S.average_daily_spend(T.daily_totals(L.expenses_only(ledger)), users)


def forecast_spend(spark, tables_dir):
    return S.forecast_spend(_daily(spark, tables_dir))


def forecast_with_history(spark, tables_dir):
    return S.forecast_with_history(_daily(spark, tables_dir))


def forecast_backtest(spark, tables_dir):
    """Errors of the seven-day forecast on every past spending day."""
    expenses = L.expenses_only(L.normalize_ledger(stored_ledger(spark, tables_dir))).withColumn("day", F.to_date("date"))
    return S.forecast_backtest(T.daily_totals(expenses))


# --- anomalies -------------------------------------------------------------------------------

def iqr_outliers(spark, tables_dir):
    return N.iqr_outliers(_expenses(spark, tables_dir), exact=True)


def exact_iqr_at_scale(spark, tables_dir):
    """Quartiles and outlier fence of every user and category with at least four expenses."""
    ledger = L.normalize_ledger(stored_ledger(spark, tables_dir))
    return N.iqr_fences(L.expenses_only(ledger))


def approx_iqr_outliers(spark, tables_dir):
    return N.iqr_outliers(_expenses(spark, tables_dir), exact=False)


def zscore_outliers(spark, tables_dir):
    return N.zscore_outliers(_expenses(spark, tables_dir))


def detect_anomalies(spark, tables_dir):
    return N.detect_anomalies(_expenses(spark, tables_dir))


def anomaly_counts(spark, tables_dir):
    return N.anomaly_counts(_expenses(spark, tables_dir))


def mark_anomalies(spark, tables_dir):
    return N.mark_anomalies(_expenses(spark, tables_dir))


# --- budgets ---------------------------------------------------------------------------------

def _budget_inputs(spark, tables_dir):
    history = stored_ledger(spark, tables_dir)
    stored = stored_budgets(spark, tables_dir)
    users = B.report_users(history, stored)
    limits = B.budget_limits(B.latest_budgets(stored), users)
    return history, users, limits


def budget_limits(spark, tables_dir):
    return _budget_inputs(spark, tables_dir)[2]


def period_status(spark, tables_dir):
    history, _, limits = _budget_inputs(spark, tables_dir)
    return B.period_status(L.expenses_only(L.ledger_rows(history)), limits, AS_OF)


def budget_utilization(spark, tables_dir):
    return B.budget_utilization(period_status(spark, tables_dir))


def overrun_forecast(spark, tables_dir):
    history, users, limits = _budget_inputs(spark, tables_dir)
    ledger = L.ledger_rows(history)
    expenses = L.expenses_only(ledger)
    status = B.period_status(expenses, limits, AS_OF)
    avg = S.average_daily_spend(T.daily_totals(expenses), ledger.select("user_id").distinct())
    return B.overrun_forecast(status, avg)


def health_score(spark, tables_dir):
    history, users, limits = _budget_inputs(spark, tables_dir)
    expenses = L.expenses_only(L.ledger_rows(history))
    status = B.period_status(expenses, limits, AS_OF)
    filled = S.fill_date_gaps(T.daily_totals(expenses))
    return B.health_score(users, history, expenses, status, filled)


# --- exports and the dashboard -----------------------------------------------------------------

def _health_parts(spark, tables_dir):
    """The cleaned ledger (persisted once) and the health score, for jobs that need both."""
    history, users, limits = _budget_inputs(spark, tables_dir)
    ledger = L.ledger_rows(history).persist(StorageLevel.MEMORY_AND_DISK)
    expenses = L.expenses_only(ledger)
    daily = T.daily_totals(expenses)
    status = B.period_status(expenses, limits, AS_OF)
    health = B.health_score(users, history, expenses, status, S.fill_date_gaps(daily))
    return ledger, expenses, daily, health


def export_ledger_csv(spark, tables_dir):
    """Writes every user's ledger as CSV (newest first) and returns the exported rows."""
    rows = X.export_rows(_ledger(spark, tables_dir))
    path = fresh_folder(spark, "export-ledger")
    X.write_ledger_csv(rows, path)
    return rows


def export_summary_csv(spark, tables_dir):
    ledger, _, _, health = _health_parts(spark, tables_dir)
    counts = ledger.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_transactions"))
    summary = X.summary_metrics(T.ledger_kpis(ledger), counts, health)
    X.write_summary_csv(summary, fresh_folder(spark, "export-summary"))
    return summary


def export_snapshot_json(spark, tables_dir):
    ledger, _, _, health = _health_parts(spark, tables_dir)
    snap = X.snapshot(T.spending_summary(ledger), health)
    X.write_snapshot_json(snap, fresh_folder(spark, "export-snapshot"))
    return snap


def dashboard_report(spark, tables_dir):
    """All dashboard figures per user in one row; the cleaned ledger is persisted once and every figure branches from it."""
    ledger, expenses, daily, health = _health_parts(spark, tables_dir)
    return dashboard_figures(ledger, expenses, daily, health)
