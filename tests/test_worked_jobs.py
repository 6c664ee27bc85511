"""Ingestion, upkeep, exports, the category model and streams on small inputs. All rows are made up for the tests."""

import csv
import datetime as dt
import json

import pytest

from ledgerspark.operators import  ledger, series
from ledgerspark.plans import files, reports
from ledgerspark.plans import maintenance as jobs
from ledgerspark.session import LEDGER_SETTING
from ledgerspark.sources.tables import spread

HISTORY = """id long, user_id string, date string, amount double, transaction_type string, category string, merchant string,
             original_message string"""
BACKUP = """user_id string, backup_file string, kind string, date string, readable_date string, address string, contact_name string,
            body string, type string, msg_box string, sub string, parts array<struct<ct:string,text:string>>,
            addrs array<struct<type:string,address:string>>"""
PAID = "Rs.120.50 debited at Cafe Blue on 02-01-2025"
DAY = dt.datetime(2025, 1, 2)


def history(spark, *rows):
    return spark.createDataFrame([(*row, *(None,) * (8 - len(row))) for row in rows], HISTORY)


def test_ledger_cleaning_fills_texts_and_drops_unreadable_rows(spark):
    rows = history(spark, (1, "u", "2025-01-02 10:00:00", 5.0, "Expense"), (2, "u", "no date", 5.0, "Expense"),
                   (3, "u", "2025-01-02 10:00:00", float("inf"), "Expense"), (4, "u", "2025-01-02T01:00:00+05:30", 7.0, "Income", "Food", "M", "text"))
    found = {r.id: (r.category, r.merchant, r.original_message, r.date) for r in ledger.normalize_ledger(rows).collect()}
    assert found == {1: ("Other", "", "", dt.datetime(2025, 1, 2, 10)), 4: ("Food", "M", "text", dt.datetime(2025, 1, 1, 19, 30))}


@pytest.mark.parametrize(("by", "expected"), [("date", [4, 3, 2, 1, 5]), ("amount", [2, 4, 3, 1, 5])])
def test_positions_follow_value_date_and_id_for_every_user(spark, by, expected):
    same = "2025-01-02 10:00:00"
    rows = [(1, "2025-01-01 09:00:00", 5.0), (2, same, 9.0), (3, same, 5.0), (4, "2025-01-02 11:00:00", 5.0), (5, "2024-12-31 00:00:00", 1.0)]
    rows = ledger.normalize_ledger(history(spark, *[(k, user, date, amount, "Expense") for user in ("u", None) for k, date, amount in rows]))
    found = ledger.sort_ledger(rows, by).orderBy("position").collect()
    assert [r.id for r in found if r.user_id == "u"] == [r.id for r in found if r.user_id is None] == expected
    assert [r.position for r in found if r.user_id is None] == [1, 2, 3, 4, 5]


def test_ingestion_counts_messages_once_and_skips_stored_ones(spark, tmp_path):
    sent = str(int(dt.datetime(2025, 1, 3, tzinfo=dt.UTC).timestamp() * 1000))
    bodies = [("u", PAID), ("u", "Rs.80 debited at Book Shop on 03-01-2025"), ("u", "see you soon"), ("v", None)]
    spark.createDataFrame([(u, "f", "sms", sent, None, "VM-BANK", None, b, "1", None, None, [], []) for u, b in bodies], BACKUP).write.parquet(str(tmp_path / "phone_backup.parquet"))
    history(spark, (1, "u", "2025-01-02 00:00:00", 120.5, "Expense", "Food", "Cafe Blue", PAID), (2, "w", "2025-01-02 00:00:00", 1.0)).write.parquet(
        str(tmp_path / "ledger_history.parquet"))
    assert {tuple(r) for r in jobs.ingest_report(spark, str(tmp_path)).collect()} == {("u", 2, 1, 2), ("w", 0, 1, 1)}
    assert [(float(r.amount), r.merchant) for r in jobs.append_new_transactions(spark, str(tmp_path)).collect()] == [(80.0, "Book Shop")]


def test_reports_count_transactions_appended_to_the_shared_ledger(spark, tmp_path):
    sent = str(int(dt.datetime(2025, 1, 3, tzinfo=dt.UTC).timestamp() * 1000))
    spark.createDataFrame([("u", "f", "sms", sent, None, "VM-BANK", None, "Rs.80 debited at Book Shop on 03-01-2025", "1", None, None, [], [])], BACKUP
                          ).write.parquet(str(tmp_path / "phone_backup.parquet"))
    history(spark, (1, "u", "2025-01-03 09:00:00", 20.0, "Expense", "Food", "Cafe Blue", "paid")).write.parquet(str(tmp_path / "ledger_history.parquet"))
    spark.conf.set(LEDGER_SETTING, str(tmp_path / "ledger"))
    try:
        appended = [jobs.append_new_transactions(spark, str(tmp_path)).count() for _ in range(2)]
        totals = [tuple(r) for r in reports.daily_totals(spark, str(tmp_path)).collect()]
        counts = [tuple(r) for r in jobs.ingest_report(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.unset(LEDGER_SETTING)
    assert appended == [1, 0] and totals == [("u", dt.date(2025, 1, 3), 100.0)] and counts == [("u", 1, 2, 2)]
    assert reports.daily_totals(spark, str(tmp_path)).first()[2] == 20.0


def test_few_tasks_are_dealt_over_all_cores_and_many_stay(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(100).coalesce(1)).rdd.getNumPartitions() == 2 * cores
    assert spread(spark.range(100, numPartitions=5 * cores)).rdd.getNumPartitions() == 5 * cores


def test_csv_exports_are_profiled_previewed_and_rejected_without_a_time_column(spark, tmp_path):
    texts = {1: 'Message,Timestamp,From\r\n"a, ""b""\nc",2025-01-02 10:00:00,X\r\nd,2025-03-01 00:00:00\r\n', 2: "body,address\nx,y\n"}
    for upload, text in texts.items():
        (tmp_path / f"upload_id={upload}").mkdir()
        (tmp_path / f"upload_id={upload}" / "a.csv").write_bytes(text.encode())
    root = str(tmp_path)
    bindings = {r.upload_id: (r.message_column, r.time_column, r.sender_column, r.accepted) for r in files.resolve_columns(spark, root).collect()}
    assert bindings == {1: ("Message", "Timestamp", "From", True), 2: ("body", None, "address", False)}
    first = {r.upload_id: r.fields for r in files.preview_rows(spark, root, 1).collect()}
    assert first == {1: {"Message": 'a, "b"\nc', "Timestamp": "2025-01-02 10:00:00", "From": "X"}, 2: {"body": "x", "address": "y"}}
    assert {r.record_no: r.fields["From"] for r in files.messages_csv(spark, root).where("upload_id = 1").collect()} == {1: "X", 2: ""}
    assert {tuple(r) for r in files.profile_messages(spark, root).collect()} == {(1, 2, 3, "2025-01", "2025-03"), (2, 1, 2, None, None)}


def test_the_forecast_follows_the_last_spending_days(spark):
    daily = spark.createDataFrame([("u", dt.date(2025, 1, k), 10.0) for k in (1, 2, 3)], "user_id string, day date, amount double")
    rows = series.forecast_with_history(daily, history_days=2).orderBy("day").collect()
    assert [(r.kind, r.day.day) for r in rows] == [("actual", 2), ("actual", 3), *[("forecast", k) for k in range(4, 11)]]
    assert all((r.amount, r.lower, r.upper) == (10.0, 8.0, 12.0) for r in rows[2:])
