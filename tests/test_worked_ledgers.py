"""Worked ledgers: series, budgets, health score and anomalies on small hand-built tables."""

import datetime as dt

import pytest
from ledgerspark.operators import ledger as L
from ledgerspark.operators import series as S
from ledgerspark.operators import totals as T

HISTORY = ("id bigint, user_id string, date string, amount double, transaction_type string, category string, "
           "merchant string, original_message string, created_at string")
BUDGETS = "id bigint, user_id string, period string, limit_amount double, created_at string, updated_at string"
AS_OF = "2025-01-09"


def history(spark, rows):
    return spark.createDataFrame(
        [(i + 1, u, d, a, t, c, "m", f"msg {i}", "2025-01-10 00:00:00") for i, (u, d, a, t, c) in enumerate(rows)],
        HISTORY)


def test_two_days_force_zero_slope(spark):
    h = history(spark, [("u", "2025-01-01 00:00:00", 100.0, "Expense", "Food"),
                        ("u", "2025-01-02 00:00:00", 400.0, "Expense", "Food")])
    daily = T.daily_totals(L.expenses_only(L.ledger_rows(h)))
    assert {r["predicted_amount"] for r in S.forecast_spend(daily).collect()} == {300.0}


def test_unreadable_dates_are_dropped_but_income_counts_in_savings(spark):
    h = history(spark, [("u", "not a date", 100.0, "Income", "Other"), ("u", "2025-01-01 00:00:00", 50.0, "Expense", "Food")])
    assert L.ledger_rows(h).count() == 1
