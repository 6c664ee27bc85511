"""The stored ledger over time: several streams, merged runs, monthly snapshots, purges and repeats. All rows are made up for the tests."""

import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import  ledger, series, store
from ledgerspark.plans import maintenance as jobs
from ledgerspark.plans import reports
from ledgerspark.session import LEDGER_SETTING
from ledgerspark.streaming import webhook

HISTORY = """id long, user_id string, date string, amount double, transaction_type string, category string, merchant string,
             original_message string, created_at string"""
DAY = dt.datetime(2025, 1, 2)


def history(spark, *rows):
    return spark.createDataFrame([(*row, *(None,) * (9 - len(row))) for row in rows], HISTORY)


@pytest.fixture
def shared(spark, tmp_path):
    """A tables folder whose changes go to a shared ledger folder."""
    spark.conf.set(LEDGER_SETTING, str(tmp_path / "ledger"))
    yield str(tmp_path)
    spark.conf.unset(LEDGER_SETTING)


def land(spark, landing, *amounts):
    rows = [(k, "u", "application/json", json.dumps({"Body": f"Rs.{k} debited at Cafe Blue on 02-01-2025"}), DAY) for k in amounts]
    spark.createDataFrame(rows, webhook.DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_streams_share_a_ledger_and_reports_show_their_messages(spark, shared):
    history(spark, (1, "u", "2025-01-02 00:00:00", 5.0, "Expense")).write.parquet(f"{shared}/ledger_history.parquet")
    ledger_ = store.LedgerStore(spark, f"{shared}/ledger", spark.read.parquet(f"{shared}/ledger_history.parquet"))
    for name, amount in (("first", 80), ("second", 90), ("first", 10)):
        land(spark, f"{shared}/{name}", amount)
        webhook.start_ingest(spark, f"{shared}/{name}", ledger_, f"{shared}/{name}-checkpoint").awaitTermination()
    land(spark, f"{shared}/third", 80, 90)  # already booked by others
    query = webhook.start_ingest(spark, f"{shared}/third", ledger_, f"{shared}/third-checkpoint")
    query.awaitTermination()
    assert webhook.streamed_rows(ledger_, query.id).count() == 0
    assert sorted(float(r.amount) for r in webhook.streamed_rows(ledger_).collect()) == [10, 80, 90]
    assert [r.amount for r in reports.daily_totals(spark, shared).collect()] == [185.0]


def batch(spark, *amounts):
    rows = [("u", DAY + dt.timedelta(days=40 * (k % 3)), k, "Expense", "Food", "M", f"message {k}") for k in amounts]
    return spark.createDataFrame(rows, "user_id string, date timestamp, amount int, transaction_type string, category string, merchant string, original_message string")


def test_a_snapshot_by_month_keeps_every_row_and_reads_one_month(spark, shared):
    rows = [(1, "u", "2025-01-31T23:30:00-02:00", 1.0), (2, None, "2025-01-05 10:00:00", 1.005, "Income", "Food", "M", " x ", "then"),
            (3, "u", "soon", 2.0), (4, "u", "2024-12-01 00:00:00", 3.0), (4, "u", "2024-12-01 00:00:00", 3.0)]
    history(spark, *rows).write.parquet(f"{shared}/ledger_history.parquet")
    before = sorted(map(str, spark.read.parquet(f"{shared}/ledger_history.parquet").collect()))
    asked = sorted(map(str, reports.query_ledger(spark, shared).collect()))
    expected = {("2025-02", 1, dt.datetime(2025, 2, 1, 1, 30), dt.datetime(2025, 2, 1, 1, 30)), ("2025-01", 1, dt.datetime(2025, 1, 5, 10), dt.datetime(2025, 1, 5, 10)),
                (None, 1, None, None), ("2024-12", 2, dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 1))}
    for _ in range(2):
        assert {tuple(r) for r in jobs.ledger_by_month(spark, shared).collect()} == expected
        stored = store.LedgerStore(spark, f"{shared}/ledger").ledger()
        assert sorted(map(str, stored.drop("month", "run").collect())) == before
        assert sorted(map(str, reports.query_ledger(spark, shared).collect())) == asked
    month = ledger.prune_stored_dates(stored, [(dt.date(2025, 1, 3), dt.date(2025, 1, 9))])
    assert {r.file.split("month=")[1][:7] for r in month.select(F.input_file_name().alias("file")).collect()} == {"2025-01"}


def test_purged_users_are_gone_from_every_report(spark, shared):
    history(spark, (1, "u", "2025-01-02 00:00:00", 5.0, "Expense", "Food"), (2, "v", "2025-01-02 00:00:00", 7.0, "Expense", "Food")).write.parquet(f"{shared}/ledger_history.parquet")
    budget = "id long, user_id string, period string, limit_amount double, created_at string, updated_at string"
    spark.createDataFrame([(1, "u", "daily", 5.0, None, None), (2, "v", "daily", 5.0, None, None)], budget).write.parquet(f"{shared}/stored_budgets.parquet")
    spark.createDataFrame([(1, "u", DAY)], "request_id long, user_id string, requested_at timestamp").write.parquet(f"{shared}/purge_requests.parquet")
    store.LedgerStore(spark, f"{shared}/ledger").append(batch(spark, 80))
    assert [tuple(r) for r in jobs.purge_users(spark, shared).collect()] == [("u", 2, 1)]
    for report in (reports.daily_totals, reports.health_score, reports.period_status, reports.latest_transactions, reports.budget_limits):
        assert {r.user_id for r in report(spark, shared).collect()} == {"v"}
    assert [tuple(r) for r in jobs.purge_users(spark, shared).collect()] == [("u", 0, 0)]


def test_repeated_bookings_go_and_the_first_stays(spark, shared):
    at = "2025-01-02 10:00:00"
    rows = [(5, "u", at, 1.005, "Expense", "Food", "M", "text"), (3, "u", "2025-01-02T15:30:00+05:30", 1.01, "Income", "Bills", None, "text"),
            (9, "u", at, 1.01, None, None, None, "text"), (6, "u", at, 1.01, None, None, None, "Text"), (7, None, at, 2.0, None, None, None, ""),
            (8, None, at, 2.0, None, None, None, ""), (1, "u", at, 2.0), (2, "u", at, 2.0), (10, "u", "soon", 2.0, None, None, None, "x"), (11, "u", "soon", 2.0, None, None, None, "x")]
    history(spark, *rows).write.parquet(f"{shared}/ledger_history.parquet")
    assert {(r.id, r.kept_id) for r in jobs.dedupe_ledger(spark, shared).collect()} == {(5, 3), (9, 3), (8, 7)}
    assert jobs.dedupe_ledger(spark, shared).count() == 0
    assert {r.id for r in store.LedgerStore(spark, f"{shared}/ledger").ledger().collect()} == {3, 6, 7, 1, 2, 10, 11}


def test_the_backtest_equals_forecasts_of_the_ledger_cut_at_each_day(spark):
    first = dt.date(2025, 1, 1)
    spent = {0: 10.0, 1: 35.5, 4: 7.25, 5: 90.0, 9: 12.0, 20: 44.0, 21: 3.0, 26: 60.0}
    daily = spark.createDataFrame([(u, first + dt.timedelta(days=k), a) for u in ("u", None) for k, a in spent.items()], "user_id string, day date, amount double")
    errors = {}
    for cut in spent:
        for r in series.forecast_spend(daily.where("user_id = 'u'").where(F.col("day") <= first + dt.timedelta(days=cut))).collect():
            ahead = (r.day - first).days
            if ahead <= max(spent):
                actual = spent.get(ahead, 0.0)
                errors.setdefault(r.horizon, []).append((r.predicted_amount - actual, 0.8 * r.predicted_amount <= actual <= 1.2 * r.predicted_amount))
    want = {h: (len(e), pytest.approx(sum(x for x, _ in e) / len(e)), pytest.approx(sum(abs(x) for x, _ in e) / len(e)), pytest.approx(sum(y for _, y in e) / len(e)))
            for h, e in errors.items()}
    found = series.forecast_backtest(daily).collect()
    for user in ("u", None):
        assert {r.horizon: tuple(r)[2:] for r in found if r.user_id == user} == want
