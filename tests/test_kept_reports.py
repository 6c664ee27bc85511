"""Totals that grow with the ledger, budget alerts, corrected ledgers and dashboards of uploads. All rows are made up for the tests."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from ledgerspark.operators import alerts, store
from ledgerspark.plans import files, streams
from ledgerspark.plans import maintenance as jobs
from ledgerspark.session import LEDGER_SETTING
from ledgerspark.streaming import webhook

HISTORY = """id long, user_id string, date string, amount double, transaction_type string, category string, merchant string,
             original_message string, created_at string"""
BUDGETS = "id long, user_id string, period string, limit_amount double, created_at string, updated_at string"
NOON = "2025-01-02 12:00:00"


def history(spark, *rows):
    return spark.createDataFrame([(*row, *(None,) * (9 - len(row))) for row in rows], HISTORY)


@pytest.fixture
def shared(spark, tmp_path):
    """A tables folder whose changes go to a shared ledger folder."""
    spark.conf.set(LEDGER_SETTING, str(tmp_path / "ledger"))
    yield str(tmp_path)
    spark.conf.unset(LEDGER_SETTING)


def booked(spark, *rows):
    return spark.createDataFrame([(u, dt.datetime.fromisoformat(d), a, kind, "Food", "M", f"{u} {d} {a}") for u, d, a, kind in rows],
                                 "user_id string, date timestamp, amount double, transaction_type string, category string, merchant string, original_message string")


def test_alerts_name_the_expense_that_reaches_the_limit(spark):
    at = dt.datetime(2025, 3, 1, 10)
    # Deliveries arrive an hour apart or within one; some of them are days late. Income does not count.
    arrivals = [("u", 30.0, "2025-01-05", 0), ("u", 10.1, "2025-01-06", 1), ("u", 39.9, "2025-01-06", 2), ("u", 50.0, "2025-01-06", 2), ("u", 900.0, "2025-01-07", 70),
                ("v", 100.0, "2025-01-06", 3), ("v", 0.0, "2025-01-06", 4), ("w", 70.0, "2025-01-06", 5), ("u", 20.0, "2025-01-05", 200), (None, 500.0, "2025-01-06", 6)]
    rows = [(u, dt.datetime.fromisoformat(d), a, "Expense", k, at + dt.timedelta(minutes=m)) for k, (u, a, d, m) in enumerate(arrivals)]
    rows.append(("v", dt.datetime(2025, 1, 6), 900.0, "Income", 99, at))
    fresh = spark.createDataFrame(rows, "user_id string, date timestamp, amount double, transaction_type string, delivery_id long, arrived_at timestamp")
    spent = [("u", dt.date(2025, 1, 1), 50.0), ("v", dt.date(2025, 1, 6), 100.0), ("v", dt.date(2025, 1, 31), 5.0)]
    earlier = spark.createDataFrame(spent, "user_id string, day date, amount double").selectExpr("user_id", "day", "cast(amount as decimal(28,2)) cents")
    limits = {"u": (50.0, 100.0, 130.0), "v": (100.0, 0.0, 205.0), "w": (70.01, 70.0, 0.0)}
    table = spark.createDataFrame([(u, *x) for u, x in limits.items()], "user_id string, daily_limit double, weekly_limit double, monthly_limit double")
    found = {(r.user_id, r.period, r.period_start): (r.delivery_id, r.spent, r.limit_amount) for r in alerts.limit_crossings(fresh, earlier, table).collect()}

    def starts(day):
        return {"Daily": day, "Weekly": day - dt.timedelta(days=day.weekday()), "Monthly": day.replace(day=1)}

    sums, want = defaultdict(float), {}
    for user, day, amount in spent:
        for period, start in starts(day).items():
            sums[user, period, start] += amount
    for user, date, amount, kind, delivery, _ in sorted(rows, key=lambda r: (r[5], r[4])):
        for (period, start), limit in zip(starts(date.date()).items(), limits.get(user, (0, 0, 0))):
            if kind == "Expense" and limit > 0:
                before = sums[user, period, start]
                sums[user, period, start] = after = round(before + amount, 2)
                if before < limit <= after:
                    want[user, period, start] = (delivery, after, limit)
    assert found == want and len(want) == 8


def land(spark, landing, *deliveries):
    rows = [(k, "u", "application/json", json.dumps({"Body": f"Rs.{amount} debited at Cafe Blue on 02-01-2025"}), dt.datetime(2025, 1, 3, 0, k)) for k, amount in deliveries]
    spark.createDataFrame(rows, webhook.DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_a_restarted_stream_repeats_and_loses_no_alert(spark, shared):
    history(spark, (1, "u", NOON, 15.0, "Expense")).write.parquet(f"{shared}/ledger_history.parquet")
    spark.createDataFrame([(1, "u", "daily", 50.0, None, None), (2, "u", "monthly", 100.0, None, None), (3, "u", "weekly", 10.0, None, None)], BUDGETS).write.parquet(f"{shared}/stored_budgets.parquet")
    first, second = ("Daily", 3, 50.0), ("Monthly", 5, 100.0)
    # The fourth delivery repeats the first; the last run finds nothing new.
    for delivered, want in [([(1, 20), (2, 14.99), (3, 0.01)], [first]), ([(4, 20), (5, 50)], [first, second]), ([], [first, second])]:
        if delivered:
            land(spark, f"{shared}/landing", *delivered)
        found = streams.stream_budget_alerts(spark, f"{shared}/landing", shared, f"{shared}/checkpoint", f"{shared}/alerts")
        assert sorted((r.period, r.delivery_id, r.spent) for r in found.collect()) == want


def test_reparsing_corrects_the_ledger_once(spark, shared):
    paid = "Rs.120.50 debited at Cafe Blue on 02-01-2025"
    first = jobs.M.classify_messages(spark.createDataFrame([(paid, "", dt.datetime(2025, 1, 2, 12))], "body string, sender string, ts timestamp")).first()
    right = (first.date.isoformat(" "), 120.5, first.transaction_type, first.category, first.merchant)
    assert right[0].startswith("2025-01-02") and right[2:] == ("Expense", "Food", "Cafe Blue")
    rows = [(1, "u", *right, paid), (2, "u", right[0], 120.504, *right[2:], f"  {paid}\n"), (3, None, "2024-05-05 00:00:00", 7.0, "Income", "Other", None, paid),
            (4, "u", "soon", 1.0, "Expense", "Bills", "M", "see you at noon"), (5, "u", NOON, 1.0, "Expense", "Bills", "M", " \n"), (6, "u", NOON, 1.0, "Expense", "Bills", "M", None)]
    history(spark, *rows).write.parquet(f"{shared}/ledger_history.parquet")
    found = {r.id: r for r in jobs.reparse_ledger(spark, shared).collect()}
    assert {k: r.outcome for k, r in found.items()} == {1: "same", 2: "same", 3: "changed", 4: "no_transaction", 5: "no_message", 6: "no_message"}
    assert found[3].changed_fields == ["amount", "category", "date", "merchant", "transaction_type"]
    assert found[1].changed_fields == found[4].changed_fields == [] and found[4].amount is None and float(found[2].amount) == 120.5
    stored = {r.id: tuple(r)[1:8] for r in store.LedgerStore(spark, f"{shared}/ledger").ledger().select(*HISTORY.replace("\n", " ").split()[::2]).collect()}
    assert stored == {r[0]: r[1:] for r in rows} | {3: (None, *right, paid)}
    again = {r.id: r.outcome for r in jobs.reparse_ledger(spark, shared).collect()}
    assert again == {k: "same" if k == 3 else r.outcome for k, r in found.items()}


def test_an_upload_has_a_dashboard_of_its_own(spark, shared):
    exports = {1: ["body,date,address", *["Rs.100 debited at Cafe Blue,2025-06-30 10:00:00,X"] * 2, "Rs.1000 credited to your account,2025-06-29 10:00:00,X", "Rs.9 debited at Cafe Blue,2024-06-29 10:00:00,X"],
               2: ["body,address", "Rs.100 debited at Cafe Blue,X"], 3: ["body,date", "see you at noon,2025-06-30 10:00:00"], 4: ["body,date", "Rs.9 debited at Cafe Blue,2024-06-29 10:00:00"]}
    for k, lines in exports.items():
        spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{shared}/exports/upload_id={k}")
    uploads = spark.createDataFrame([(k, "u") for k in [*exports]], "upload_id long, user_id string")
    spark.createDataFrame([(1, "u", "daily", 400.0, None, None), (2, "u", "weekly", 0.0, None, None)], BUDGETS).write.parquet(f"{shared}/stored_budgets.parquet")
    found = {r.upload_id: r for r in files.analyse_uploads(spark, f"{shared}/exports", uploads, shared).collect()}
    assert {k: (r.status, r.transactions) for k, r in found.items()} == {1: ("analysed", 3), 2: ("rejected", 0), 3: ("no_transactions", 0), 4: ("none_in_window", 0)}
    assert all(x is None for k in (2, 3, 4) for x in tuple(found[k])[4:])
    one = found[1]
    assert (one.expenses, one.income, one.net, one.mean_amount, one.avg_daily, one.anomalies, one.top_category) == (200.0, 1000.0, 800.0, 400.0, 200.0, 0, "Other")
    # Savings 80; half of the daily, 3300 of 3500 and 14800 of 15000 are left; one day of spending counts as 50.
    adherence = (50 + 100 * 3300 / 3500 + 100 * 14800 / 15000) / 3
    assert one.score == pytest.approx(0.4 * 80 + 0.35 * adherence + 0.25 * 50, abs=0.051)
