"""Aggregations over the ledger: period totals, category totals and per-user summaries.

All are ``groupBy`` aggregations with map-side partial aggregation, so a very large account is
combined inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ledger import search_condition

def _is(kind: str):
    return F.col("transaction_type") == kind


def daily_totals(expenses: DataFrame) -> DataFrame:
    """Expense sum per user and day with spending."""
    return expenses.groupBy("user_id", "day").agg(F.sum("amount").alias("amount"))


def week_start(day, first_weekday: int = 3):
    """Latest ``first_weekday`` (``dayofweek`` numbering, Sunday = 1; default Tuesday) on or before ``day``."""
    return F.date_sub(day, ((F.dayofweek(day) - first_weekday + 7) % 7).cast("int"))


def weekly_totals(expenses: DataFrame, first_weekday: int = 3) -> DataFrame:
    """Expense sum per user and week; weeks run Tuesday to Monday by default."""
    return (expenses.groupBy("user_id", week_start(F.col("day"), first_weekday).alias("week_start"))
            .agg(F.sum("amount").alias("amount")))


def monthly_totals(expenses: DataFrame) -> DataFrame:
    return (expenses.groupBy("user_id", F.trunc("day", "month").alias("month_start"))
            .agg(F.sum("amount").alias("amount")))


def category_totals(ledger: DataFrame) -> DataFrame:
    """Sum of all amounts (both directions) per user and category, and its share of the user's sum."""
    sums = ledger.groupBy("user_id", "category").agg(F.sum("amount").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("user_id"))
    return sums.withColumn("share", F.try_divide(F.col("amount"), F.nullif(total, F.lit(0.0))))


def monthly_category_trend(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy("user_id", F.date_format("date", "yyyy-MM").alias("month"), "category")
            .agg(F.sum("amount").alias("amount")))


def spending_summary(ledger: DataFrame) -> DataFrame:
    """Count, expense and income totals, mean amount, sorted distinct categories and date range per user."""
    return ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum(F.when(_is("Expense"), F.col("amount"))), F.lit(0.0)).alias("total_expenses"),
        F.coalesce(F.sum(F.when(_is("Income"), F.col("amount"))), F.lit(0.0)).alias("total_income"),
        F.avg("amount").alias("avg_transaction"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def ledger_kpis(ledger: DataFrame) -> DataFrame:
    """Expenses, income, mean amount and net (income - expenses) per user."""
    agg = ledger.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(_is("Expense"), F.col("amount"))), F.lit(0.0)).alias("expenses"),
        F.coalesce(F.sum(F.when(_is("Income"), F.col("amount"))), F.lit(0.0)).alias("income"),
        F.avg("amount").alias("mean_amount"),
    )
    return agg.withColumn("net", F.col("income") - F.col("expenses"))


def filtered_totals(ledger: DataFrame, category: str = "All", transaction_type: str = "All",
                    merchant_search: str = "") -> DataFrame:
    """Rows matching a search, all rows, and the expense and income sums of the matching rows."""
    match = search_condition(category, transaction_type, merchant_search)
    return ledger.groupBy("user_id").agg(
        F.count_if(match).alias("matching_rows"),
        F.count(F.lit(1)).alias("all_rows"),
        F.coalesce(F.sum(F.when(match & _is("Expense"), F.col("amount"))), F.lit(0.0)).alias("expense_sum"),
        F.coalesce(F.sum(F.when(match & _is("Income"), F.col("amount"))), F.lit(0.0)).alias("income_sum"),
    )


def distinct_categories(ledger: DataFrame) -> DataFrame:
    return ledger.select("user_id", "category").distinct()
