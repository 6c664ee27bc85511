"""Budget alerts: which newly booked expense brought a user's day, week or month to its limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .budgets import PERIODS
from .store import cents

PERIOD = ["user_id", "period", "period_start"]
ALERT_SCHEMA = """user_id string, period string, period_start date, delivery_id bigint, raised_at timestamp,
                  spent double, limit_amount double"""


def with_periods(rows: DataFrame) -> DataFrame:
    """Each row once for its ``day``, its week (from Monday) and its calendar month."""
    starts = {"Daily": F.col("day"), "Weekly": F.trunc("day", "week"), "Monthly": F.trunc("day", "month")}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), starts[name].alias("period_start")) for _, name, _ in PERIODS])
    return rows.select("*", F.inline(periods))


def limits_by_period(limits: DataFrame) -> DataFrame:
    """``budget_limits`` with one row for each limit above 0."""
    entries = ", ".join(f"'{name}', {period}_limit" for period, name, _ in PERIODS)
    return limits.selectExpr("user_id", f"stack({len(PERIODS)}, {entries}) as (period, limit_amount)").filter("limit_amount > 0")


def limit_crossings(booked: DataFrame, earlier: DataFrame, limits: DataFrame) -> DataFrame:
    """One row for each period that ``booked`` expenses take from below its limit to the limit or above.

    ``booked`` holds new ledger rows with ``delivery_id`` and ``arrived_at``; they count in order of arrival.
    ``earlier`` holds what was spent before (``user_id, day, cents``) and ``limits`` the ``budget_limits``.

    Booked amounts are never negative, so spending only grows. The sums of each hour of arrivals say in which hour a
    limit is reached, and only the expenses of that hour are put in order.
    """
    expenses = booked.filter("transaction_type = 'Expense'").select(
        "user_id", F.to_date("date").alias("day"), "delivery_id", "arrived_at", cents(F.col("amount")).alias("cents"),
        F.date_trunc("hour", "arrived_at").alias("hour"))
    counted = with_periods(expenses).join(limits_by_period(limits), ["user_id", "period"])
    hours = counted.groupBy(*PERIOD, "limit_amount", "hour").agg(F.sum("cents").alias("cents"))
    before = (with_periods(earlier.select("user_id", "day", "cents")).join(hours.select(*PERIOD).distinct(), PERIOD, "left_semi")
              .groupBy(*PERIOD).agg(F.sum("cents").alias("before")))
    period = Window.partitionBy(*PERIOD)
    so_far = F.sum("cents").over(period.orderBy("hour"))
    reached = (hours.join(before, PERIOD, "left").withColumn("after", F.coalesce("before", F.lit(0)) + so_far)
               .withColumn("before", F.col("after") - F.col("cents"))
               .filter((F.col("before").cast("double") < F.col("limit_amount")) & (F.col("after").cast("double") >= F.col("limit_amount"))))
    in_order = counted.drop("limit_amount").join(reached.select(*PERIOD, "hour", "limit_amount", "before"), [*PERIOD, "hour"])
    arrival = period.orderBy("arrived_at", "delivery_id").rowsBetween(Window.unboundedPreceding, 0)
    spent = in_order.withColumn("spent", F.col("before") + F.sum("cents").over(arrival))
    return (spent.filter((F.col("spent").cast("double") >= F.col("limit_amount"))
                         & ((F.col("spent") - F.col("cents")).cast("double") < F.col("limit_amount")))
            .select(*PERIOD, "delivery_id", F.col("arrived_at").alias("raised_at"), F.col("spent").cast("double").alias("spent"), "limit_amount"))
