"""Message jobs over the phone backups (``phone_backup``) and the labelled texts.

The single-rule jobs apply one stage of the parser to the SMS rows so each rule can be checked on
its own; ``parse_messages`` applies all of them to every SMS and MMS message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages as M
from ..session import prepare
from ..sources.tables import load, spread


def _sms(spark: SparkSession, tables_dir: str) -> DataFrame:
    backup = load(prepare(spark), tables_dir, "phone_backup")
    return backup.filter(F.col("kind") == "sms").select("user_id", "backup_file", "date", "readable_date", "body")


def backup_messages(spark, tables_dir) -> DataFrame:
    return M.backup_messages(load(prepare(spark), tables_dir, "phone_backup"))


def _keep(df: DataFrame, *extra: str) -> DataFrame:
    return df.select("user_id", "backup_file", "body", *extra)


def drop_noise(spark, tables_dir):
    return _keep(M.drop_noise(_sms(spark, tables_dir)))


def detect_transactions(spark, tables_dir):
    return _keep(M.detect_transactions(_sms(spark, tables_dir)))


def extract_amounts(spark, tables_dir):
    return _keep(M.extract_amounts(_sms(spark, tables_dir)), "amount")


def extract_direction(spark, tables_dir):
    return _keep(M.extract_direction(_sms(spark, tables_dir)), "transaction_type")


def extract_merchants(spark, tables_dir):
    return _keep(M.extract_merchants(_sms(spark, tables_dir)), "merchant")


def extract_dates(spark, tables_dir):
    return _keep(M.extract_dates(M.with_message_time(_sms(spark, tables_dir))), "date")


def extract_primary(spark, tables_dir):
    classified = M.classify_messages(M.with_message_time(_sms(spark, tables_dir)).withColumn("sender", F.lit("")))
    primary = classified.withColumn("path", F.when(F.col("path") == "primary", F.col("path")))
    return (M.records_only(primary)
            .withColumn("merchant", F.nullif(F.col("merchant"), F.lit("")))
            .select("user_id", "backup_file", "body", "amount", "transaction_type", "merchant", "date", "category"))


def detect_financial(spark, tables_dir):
    return _keep(M.detect_financial(_sms(spark, tables_dir)))


def fallback_amounts(spark, tables_dir):
    return _keep(M.fallback_amounts(_sms(spark, tables_dir)), "amount")


def fallback_direction(spark, tables_dir):
    return _keep(M.fallback_direction(_sms(spark, tables_dir)), "transaction_type")


def fallback_merchants(spark, tables_dir):
    return _keep(M.fallback_merchants(_sms(spark, tables_dir)), "merchant")


def normalize_timestamps(spark, tables_dir):
    backup = load(prepare(spark), tables_dir, "phone_backup")
    return M.with_message_time(backup.select("user_id", "backup_file", "date", "readable_date"))


def read_backup(spark, tables_dir):
    return backup_messages(spark, tables_dir).select(*M.MESSAGE_COLUMNS)


def parse_messages(spark, tables_dir):
    return M.parse_messages(spread(backup_messages(spark, tables_dir)))


def parse_messages_strict(spark, tables_dir):
    return M.parse_messages(spread(backup_messages(spark, tables_dir)), strict=True)


def parse_outcome_counts(spark, tables_dir):
    """Per user and kind: messages read, booked by the primary rules, by the fallback, dropped, undated."""
    classified = M.classify_messages(M.with_message_time(spread(backup_messages(spark, tables_dir))))
    counts = classified.groupBy("user_id", "kind").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("path") == "primary").alias("primary"),
        F.count_if(F.col("path") == "fallback").alias("fallback"),
        F.count_if(F.col("path").isNotNull() & F.col("date").isNull()).alias("undated"))
    return counts.select("user_id", "kind", "messages", "primary", "fallback",
                         (F.col("messages") - F.col("primary") - F.col("fallback")).alias("dropped"), "undated")


def categorize_keywords(spark, tables_dir):
    labelled = load(prepare(spark), tables_dir, "labelled_messages")
    return M.categorize_keywords(labelled.select("example_id", "text")).select("example_id", "category")
