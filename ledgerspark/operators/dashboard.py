"""The dashboard: a ledger's main figures in one row for each user, or for whatever else ``user_id`` stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import anomalies as N
from . import series as S
from . import totals as T

FIGURES = ["expenses", "income", "net", "mean_amount", "score", "label", "avg_daily", "forecast_7d", "anomalies", "top_category"]


def dashboard_figures(ledger: DataFrame, expenses: DataFrame, daily: DataFrame, health: DataFrame) -> DataFrame:
    """Totals, health, forecast, anomalies and the top category of every user in ``ledger`` (see ``ledger_rows``).

    ``expenses`` and ``daily`` are the ledger's expenses and their daily totals, ``health`` the users' health scores.
    """
    avg = S.average_daily_spend(daily, ledger.select("user_id").distinct())
    forecast = S.forecast_spend(daily).groupBy("user_id").agg(F.sum("predicted_amount").alias("forecast_7d"))
    anomalies = N.anomaly_counts(expenses).select("user_id", F.col("total").alias("anomalies"))
    largest = Window.partitionBy("user_id").orderBy(F.col("amount").desc(), F.col("category").asc())
    top = (T.category_totals(ledger).withColumn("_rk", F.row_number().over(largest)).filter(F.col("_rk") == 1)
           .select("user_id", F.col("category").alias("top_category")))
    out = T.ledger_kpis(ledger)
    for figures in (health.select("user_id", "score", "label"), avg, forecast, anomalies, top):
        out = S.join_users(out, figures, "left")
    defaults = {"avg_daily": F.lit(0.0), "forecast_7d": F.lit(0.0), "anomalies": F.lit(0).cast("bigint")}
    return out.select("user_id", *[F.coalesce(c, defaults[c]).alias(c) if c in defaults else F.col(c) for c in FIGURES])
