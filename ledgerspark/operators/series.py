"""Daily spending series: gap filling, rolling means, weighted averages and the 7-day forecast.

Everything here starts from the daily totals, which hold at most one row per user and day, so the
per-user windows and joins stay small however many transactions an account has.

For the trailing ``n`` days ending at a user's last expense day, with ``i = n - (last - day)``
(1 for the oldest day, ``n`` for the last) and daily totals ``y`` (missing days are 0)::

    wma   = sum(i*y) / (n(n+1)/2)
    slope = (sum(i*y) - (n+1)/2 * sum(y)) / (n(n*n-1)/12)      (least squares; 0 when n < 3)

Zero days add nothing to either sum, so no calendar is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import round_half_up


def join_users(left: DataFrame, right: DataFrame, how: str, extra: list[str] | None = None) -> DataFrame:
    """Join on ``user_id`` (and ``extra``) treating a NULL user as a key of its own."""
    keys = ["user_id"] + (extra or [])
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r["_r_" + k])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*["_r_" + k for k in keys])


def fill_date_gaps(daily: DataFrame) -> DataFrame:
    """Every day from each user's first to last expense day; days without spending are 0."""
    bounds = daily.groupBy("user_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = bounds.select("user_id", F.explode(F.sequence("first", "last")).alias("day"))
    filled = join_users(calendar, daily, "left", ["day"])
    return filled.select("user_id", "day", F.coalesce("amount", F.lit(0.0)).alias("amount"))


def rolling_average(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Mean of each spending day and up to ``rows - 1`` earlier spending days (rows, not calendar days)."""
    w = Window.partitionBy("user_id").orderBy("day").rowsBetween(-(rows - 1), 0)
    return daily.withColumn("avg_7", F.avg("amount").over(w))


def trend_sums(daily: DataFrame, window: int = 14, min_window: int = 1) -> DataFrame:
    """Per user: ``last`` day, ``n`` and the weighted sums over the trailing ``n`` days."""
    per_user = Window.partitionBy("user_id")
    with_bounds = (daily.withColumn("last", F.max("day").over(per_user))
                   .withColumn("first", F.min("day").over(per_user)))
    span = F.datediff("last", "first") + 1
    n = F.least(span, F.lit(max(min_window, window)))
    staged = with_bounds.withColumn("n", n).withColumn("i", F.col("n") - F.datediff("last", "day"))
    return staged.groupBy("user_id").agg(
        F.first("last").alias("last"),
        F.first("n").alias("n"),
        F.sum(F.when(F.col("i") >= 1, F.col("i") * F.col("amount")).otherwise(0.0)).alias("s_iy"),
        F.sum(F.when(F.col("i") >= 1, F.col("amount")).otherwise(0.0)).alias("s_y"),
    )


def _wma(sums: DataFrame):
    n = F.col("n").cast("double")
    return F.col("s_iy") / (n * (n + 1) / 2)


def _slope(sums: DataFrame):
    n = F.col("n").cast("double")
    raw = (F.col("s_iy") - (n + 1) / 2 * F.col("s_y")) / (n * (n * n - 1) / 12)
    return F.when(F.col("n") >= 3, raw).otherwise(F.lit(0.0))


def average_daily_spend(daily: DataFrame, users: DataFrame, window: int = 14) -> DataFrame:
    """Weighted mean of the last ``min(span, window)`` days, newest heaviest; 0 for users without expenses.

    ``users`` lists every user that gets a row (one column ``user_id``)."""
    sums = trend_sums(daily, window, 1)
    avg = sums.select("user_id", _wma(sums).alias("avg_daily"))
    return (join_users(users, avg, "left")
            .select("user_id", F.coalesce("avg_daily", F.lit(0.0)).alias("avg_daily")))


def forecast_spend(daily: DataFrame, window: int = 14, horizon: int = 7, trend_weight: float = 0.3) -> DataFrame:
    """``max(0, wma + trend_weight * slope * h)`` for h = 1..horizon days after the last expense day."""
    sums = trend_sums(daily, window, 3)
    base = sums.select("user_id", "last", _wma(sums).alias("wma"), _slope(sums).alias("slope"))
    steps = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    predicted = F.greatest(F.lit(0.0), F.col("wma") + trend_weight * F.col("slope") * F.col("horizon"))
    return steps.select("user_id", F.date_add("last", F.col("horizon")).alias("day"),
                        F.col("horizon").cast("int").alias("horizon"),
                        round_half_up(predicted, 2).alias("predicted_amount"))


def forecast_with_history(daily: DataFrame, history_days: int = 30, window: int = 14, horizon: int = 7,
                          band: float = 0.2) -> DataFrame:
    """The latest ``history_days`` spending days (kind ``actual``), then the forecast with a +/- band."""
    w = Window.partitionBy("user_id").orderBy(F.col("day").desc())
    actual = (daily.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= history_days)
              .select("user_id", "day", F.lit("actual").alias("kind"), "amount",
                      F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper")))
    fc = forecast_spend(daily, window, horizon)
    forecast = fc.select("user_id", "day", F.lit("forecast").alias("kind"),
                         F.col("predicted_amount").alias("amount"),
                         (F.col("predicted_amount") * (1 - band)).alias("lower"),
                         (F.col("predicted_amount") * (1 + band)).alias("upper"))
    return actual.unionByName(forecast)


def forecast_backtest(daily: DataFrame, window: int = 14, horizon: int = 7, trend_weight: float = 0.3, band: float = 0.2) -> DataFrame:
    """How well ``forecast_spend`` would have done on every past spending day, per user and days ahead.

    The forecast of a day needs two running sums over the ``window`` days up to it, so all of them come from one pass
    over the daily totals. A prediction counts if its day is no later than the user's last expense day.
    """
    user = Window.partitionBy("user_id")
    recent = user.orderBy("number").rangeBetween(1 - window, 0)
    # Days are numbered from the user's first, which keeps the sums small and exact.
    days = daily.withColumns({"first": F.min("day").over(user), "last": F.max("day").over(user)})
    sums = days.withColumn("number", F.datediff("day", "first") + 1).select(
        "user_id", "day", "last", F.least("number", F.lit(max(3, window))).alias("n"),
        F.sum("amount").over(recent).alias("s_y"), (F.sum(F.col("number") * F.col("amount")).over(recent)
                                                    + (F.least("number", F.lit(max(3, window))) - F.col("number")) * F.sum("amount").over(recent)).alias("s_iy"))
    steps = sums.select("user_id", "day", "last", _wma(sums).alias("wma"), _slope(sums).alias("slope"),
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    predicted = F.greatest(F.lit(0.0), F.col("wma") + trend_weight * F.col("slope") * F.col("horizon"))
    made = (steps.select("user_id", F.date_add("day", F.col("horizon")).alias("day"), "last", "horizon", round_half_up(predicted, 2).alias("predicted"))
            .filter(F.col("day") <= F.col("last")))
    met = join_users(made, daily, "left", ["day"]).withColumn("actual", F.coalesce("amount", F.lit(0.0)))
    error = F.col("predicted") - F.col("actual")
    inside = F.col("actual").between(F.col("predicted") * (1 - band), F.col("predicted") * (1 + band))
    return met.groupBy("user_id", F.col("horizon").cast("int").alias("horizon")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(inside.cast("double")).alias("in_band"))
