"""Ledger cleaning, filters, searches and per-user ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import ledger_date

LEDGER_COLUMNS = ["id", "user_id", "date", "amount", "transaction_type", "category", "merchant",
                  "original_message"]


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _day_text(day, shift: int) -> str:
    """The day ``shift`` days later as text; before the first or after the last calendar day where there is none."""
    try:
        return (_as_date(day) + dt.timedelta(days=shift)).isoformat()
    except OverflowError:
        return "0000" if shift < 0 else "9999-99"


def prune_stored_dates(stored: DataFrame, stretches: list[tuple], column: str = "date") -> DataFrame:
    """Keeps stored rows whose date text can fall within one of ``stretches`` (first day, last day).

    The comparison is on the text, so Parquet skips row groups by their statistics; it keeps one
    day of margin on each side because a stored offset can move the UTC day. The exact bound is
    applied after parsing. A table laid out by month (see ``store``) is pruned by its ``month`` folders instead.
    """
    within = F.lit(False)
    if "month" in stored.columns:
        for first_day, last_day in stretches:
            within = within | F.col("month").between(_day_text(first_day, 0)[:7], _day_text(last_day, 0)[:7])
        return stored.filter(within)
    for first_day, last_day in stretches:
        within = within | ((F.col(column) >= _day_text(first_day, -1)) & (F.col(column) < _day_text(last_day, 2)))
    return stored.filter(within)


def ledger_rows(ledger_history: DataFrame, *keep: str) -> DataFrame:
    """Stored rows with a readable date, as UTC timestamps, plus ``day`` (the UTC date) and the columns ``keep``. Repeats stay."""
    return (ledger_history
            .select("id", "user_id", ledger_date(F.col("date")).alias("date"), "amount",
                    "transaction_type", "category", "merchant", "original_message", *keep)
            .filter(F.col("date").isNotNull())
            .withColumn("day", F.to_date("date")))


def normalize_ledger(ledger_history: DataFrame, *keep: str) -> DataFrame:
    """Rows with a readable date and a finite amount; missing category is Other, other missing text ``''``."""
    finite = (F.col("amount").isNotNull() & ~F.isnan("amount")
              & (F.abs(F.col("amount")) != float("inf")))
    return (ledger_rows(ledger_history, *keep).filter(finite)
            .select("id", "user_id", "date", "amount",
                    F.coalesce("transaction_type", F.lit("")).alias("transaction_type"),
                    F.coalesce("category", F.lit("Other")).alias("category"),
                    F.coalesce("merchant", F.lit("")).alias("merchant"),
                    F.coalesce("original_message", F.lit("")).alias("original_message"), *keep))


def expenses_only(ledger: DataFrame) -> DataFrame:
    """Expense rows (type exactly ``Expense``) with an amount; ``ledger`` comes from ``ledger_rows``."""
    return ledger.filter((F.col("transaction_type") == "Expense") & F.col("amount").isNotNull())


def in_days(date: Column, first_day, last_day) -> Column:
    """Whole-day inclusive range: ``first_day 00:00 <= date < last_day + 1 day``."""
    lo = F.lit(_as_date(first_day)).cast("timestamp")
    hi = F.lit(_as_date(last_day) + dt.timedelta(days=1)).cast("timestamp")
    return (date >= lo) & (date < hi)


def with_position(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``position``: the 1-based place of each row within its user, descending by ``keys``.

    Rows are only sorted within one value and day of a user. The rows before them are counted per
    value and day first, so a very large account brings its counts together, never its rows.
    """
    group = F.struct(*[F.to_date("date").alias("day") if k == "date" else F.col(k) for k in keys if k != "id"])
    # Structs compare equal when the user inside is NULL, so rows without a user keep their place.
    rows = rows.withColumns({"_user": F.struct("user_id"), "_group": group})
    earlier = Window.partitionBy("_user").orderBy(F.col("_group").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("_user", "_group").agg(F.count(F.lit(1)).alias("_n"))
              .select("_user", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("_user", "_group").orderBy(*[F.col(k).desc() for k in keys])
    return (rows.withColumn("_place", F.row_number().over(inside)).join(before, ["_user", "_group"])
            .withColumn("position", (F.col("_before") + F.col("_place")).cast("int")).drop("_user", "_group", "_place", "_before"))


def query_ledger(ledger_history: DataFrame, start, end, category: str | None = None,
                 transaction_type: str | None = None) -> DataFrame:
    """Each user's rows between two whole days (inclusive), newest first, with their 1-based position."""
    rows = ledger_rows(prune_stored_dates(ledger_history, [(start, end)]))
    rows = rows.filter(in_days(F.col("date"), start, end))
    if category is not None:
        rows = rows.filter(F.col("category") == category)
    if transaction_type is not None:
        rows = rows.filter(F.col("transaction_type") == transaction_type)
    return with_position(rows, ["date", "id"]).select(*LEDGER_COLUMNS, "position")


def analysis_window(ledger: DataFrame, first_day, last_day, min_amount: float = 0.0,
                    expenses: bool = True) -> DataFrame:
    """Rows in a whole-day range with ``amount >= min_amount``, optionally expenses only."""
    rows = ledger.filter(in_days(F.col("date"), first_day, last_day) & (F.col("amount") >= min_amount))
    if expenses:
        rows = rows.filter(F.col("transaction_type") == "Expense")
    return rows


def search_condition(category: str = "All", transaction_type: str = "All", merchant_search: str = "") -> Column:
    """Category and type equality (``All`` disables each) and a case-insensitive merchant pattern."""
    cond = F.lit(True)
    if category != "All":
        cond = cond & (F.col("category") == category)
    if transaction_type != "All":
        cond = cond & (F.col("transaction_type") == transaction_type)
    if merchant_search:
        cond = cond & F.col("merchant").rlike("(?i)" + merchant_search)
    return F.coalesce(cond, F.lit(False))


def search_ledger(ledger: DataFrame, category: str = "All", transaction_type: str = "All",
                  merchant_search: str = "") -> DataFrame:
    return ledger.filter(search_condition(category, transaction_type, merchant_search))


def latest_transactions(ledger: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ``limit`` rows of each user (all rows when ``limit`` is 0 or None).

    ``row_number() <= limit`` is planned as a per-partition group limit before the shuffle, so a
    very large account ships at most ``limit`` rows per map task.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("date").desc(), F.col("id").desc())
    ranked = ledger.withColumn("position", F.row_number().over(w))
    if limit:
        ranked = ranked.filter(F.col("position") <= limit)
    return ranked.select(*LEDGER_COLUMNS, "position")


SORT_KEYS = {"date": ["date", "id"], "amount": ["amount", "date", "id"], "category": ["category", "date", "id"]}


def sort_ledger(ledger: DataFrame, by: str = "amount") -> DataFrame:
    """Position of each row within its user, descending by ``by`` (then date, then id)."""
    return with_position(ledger.filter(F.col(by).isNotNull()), SORT_KEYS[by]).select(*LEDGER_COLUMNS, "position")
