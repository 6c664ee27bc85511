"""Worked alert cases for the primary and fallback rules.

All message bodies below are made up for the test; they imitate bank alerts but are not real.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import extraction
from ledgerspark.operators import messages as M
from ledgerspark.session import prepare

MESSAGE_SCHEMA = ("user_id string, backup_file string, kind string, date string, readable_date string, "
                  "sender string, contact_name string, body string, type string")
MSG_TIME = dt.datetime(2025, 1, 20, 10, 0)

# body, path, amount, type, merchant, category, date (None = message time)
CASES = [
    ("Rs 250.50 spent at Swiggy on 05-Jan-25", "primary", "250.50", "Expense", "Swiggy", "Food", dt.datetime(2025, 1, 5)),
    ("INR 45,000 credited from Acme Corp.", "primary", "45000", "Income", "Acme Corp", "Other", None),
    ("Acct debited for Rs 300; ravi kumar credited. UPI:123", "primary", "300", "Expense", "Ravi Kumar", "Other", None),
    ("750 INR charged at h&m store on 3/2/2025", "primary", "750", "Expense", "H&M Store", "Shopping", dt.datetime(2025, 2, 3)),
    ("Rs 60 spent at Dominos on 31-02-2025", "primary", "60", "Expense", "Dominos", "Other", None),
    ("Dear student, Rs 900 paid 1234567890ab", "primary", "900", "Expense", "BANK", "Other", None),
    ("Rs 100 spent at KFC, bal ₹ 900", "primary", "900", "Expense", "Kfc", "Food", None),
    ("A/c XX1234 Rs 500 debited", "primary", "1234", "Expense", "BANK", "Other", None),
    ("Rs 90 debited; Rs 10 cashback credited", "primary", "90", "Income", "BANK", "Other", None),
    ("Rs 80 paid at Swiggy UPI:42", "primary", "80", "Expense", "BANK", "Personal", None),
    ("Rs 499 will be debited for Netflix", "fallback", "499", "Expense", "Netflix", "Entertainment", None),
    ("UPI txn of Rs.120 to uber india ref 99", "fallback", "120", "Expense", "uber india", "Travel", None),
    ("Rs 700 credited.", "fallback", "700", "Income", "BANK", "Other", None),
    ("₹499 will be debited for Netflix", None, None, None, None, None, None),
    ("Dear student, txn 1234567890ab of Rs 900", None, None, None, None, None, None),
    ("Your OTP is 482913", None, None, None, None, None, None),
    (None, None, None, None, None, None, None),
    ("  \t\n ", None, None, None, None, None, None),
    ("Rs 628 debited from a/c **3613", "primary", "628", "Expense", "BANK", "Other", None),
    ("Rs 12 spent at Cafe\non line two", "primary", "12", "Expense", "Cafe", "Food", None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [("u", "f", "sms", "1737367200000", None, " BANK ", None, body, "1") for body, *_ in CASES]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    out = M.classify_messages(M.with_message_time(df)).collect()
    return {r["body"]: r for r in out}


@pytest.mark.parametrize("body,path,amount,kind,merchant,category,date", CASES)
def test_case(classified, body, path, amount, kind, merchant, category, date):
    row = classified[body]
    assert row["path"] == path
    if path is None:
        return
    assert row["amount"] == Decimal(amount)
    assert row["transaction_type"] == kind
    assert row["merchant"] == merchant
    assert row["category"] == category
    assert row["date"] == (date or MSG_TIME)


def test_epoch_units_decided_per_row(spark):
    df = spark.createDataFrame([("1736150400",), ("1736150400000",), ("",), (None,), ("12x",),
                                ("99999999999999999999",)], "d string")
    out = M.with_message_time(df.withColumn("readable_date", F.lit(None).cast("string")).withColumnRenamed("d", "date"))
    got = [r["ts"] for r in out.collect()]
    assert got[:2] == [dt.datetime(2025, 1, 6, 8, 0)] * 2
    assert got[2:] == [None] * 4


def test_readable_date_in_phone_zone(spark):
    df = spark.createDataFrame([(None, "Mar 2, 2025 8:31:11 PM"), ("", "jan 1, 2025 12:00:00 am")],
                               "date string, readable_date string")
    got = [r["ts"] for r in M.with_message_time(df).collect()]
    assert got == [dt.datetime(2025, 3, 2, 15, 1, 11), dt.datetime(2024, 12, 31, 18, 30)]


def test_amount_too_large_is_null(spark):
    df = spark.createDataFrame([("Rs 12345678901234567890 debited",)], "body string")
    assert M.extract_amounts(df).collect()[0]["amount"] is None


def test_strict_mode_drops_noise_and_prefers_marker_then_number(spark):
    rows = [("u", "f", "sms", "1737367200000", None, "BANK", None, b, "1")
            for b in ["A/c XX1234 Rs 500 debited", "Rs 499 will be debited for X", "Dear student, Rs 900 paid 1234567890ab"]]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r["original_message"]: r["amount"] for r in M.parse_messages(df, strict=True).collect()}
    assert got == {"A/c XX1234 Rs 500 debited": Decimal("500")}


def test_repeated_messages_give_repeated_rows(spark):
    row = ("u", "f", "sms", "1737367200000", None, "BANK", None, "Rs 5 spent at Tulsi Store", "1")
    df = spark.createDataFrame([row, row, row], MESSAGE_SCHEMA)
    assert M.parse_messages(df).count() == 3


def test_mms_body_and_sender(spark):
    backup = spark.createDataFrame(
        [("u", "f", "mms", "1", None, "ADDR", None, None, "1", "2", "subj",
          [("application/smil", None), ("text/plain", "Rs 5 paid"), ("TEXT/plain", " "), ("text/plain", "at X")],
          [("151", "+9100"), ("137", "VM-BANK")]),
         ("u", "f", "mms", "1", None, "ADDR", None, None, "1", None, " subj ", [], [])],
        "user_id string, backup_file string, kind string, date string, readable_date string, address string, "
        "contact_name string, body string, type string, msg_box string, sub string, "
        "parts array<struct<ct:string,text:string>>, addrs array<struct<type:string,address:string>>")
    got = [(r["body"], r["sender"], r["type"]) for r in M.backup_messages(backup).collect()]
    assert got == [("Rs 5 paid at X", "VM-BANK", "2"), ("subj", "ADDR", "1")]


def test_parse_plan_evaluates_rules_once_and_in_the_jvm(spark):
    df = spark.createDataFrame([("u", "f", "sms", "1", None, "B", None, "Rs 5 paid", "1")], MESSAGE_SCHEMA)
    plan = M.parse_messages(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The record filter stays above the projection that computes the rules.
    assert "Filter" in plan and plan.index("Filter") < plan.index("Generate")


def test_keywords_are_found_as_whole_words_only(spark):
    text = spark.createDataFrame([("amazon_in vi video, amazon;é ékfc kfc9 zee5 3vi mr",)], "text string")
    assert text.select(F.regexp_extract_all("text", F.lit(extraction.KEYWORDS), 0)).first()[0] == ["vi", "amazon", "zee5", "mr"]


@pytest.mark.parametrize("text, expense, income", [
    ("debited", True, False), ("rs 5 debited. credited", False, True), ("spent\u00a0refund", True, True),
    ("undebited paid_ (credit)", False, False), ("épaid paid", True, False)])
def test_direction_words_stand_between_spaces(spark, text, expense, income):
    row = spark.createDataFrame([(text,)], "text string").select(extraction.has_expense_word(F.col("text")), extraction.has_income_word(F.col("text")))
    assert tuple(row.first()) == (expense, income)


def test_no_method_of_generated_code_is_too_long_to_be_compiled(spark):
    assert int(prepare(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_records_to_book_are_chosen_after_the_rules_have_run(spark):
    # Made-up messages: one with a time, one without, one that is no transaction and one without a text.
    rows = [("Rs 5 paid at Swiggy", MSG_TIME), ("Rs 6 paid at Swiggy", None), ("Hello", MSG_TIME), (None, MSG_TIME)]
    messages = spark.createDataFrame(rows, "body string, ts timestamp").withColumn("sender", F.lit("BANK"))
    records = M.records_only(M.classify_messages(messages), dated=True)
    assert [r["text"] for r in records.collect()] == ["Rs 5 paid at Swiggy"]
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert sum(line.lstrip(" +-:").startswith("Filter") for line in plan.splitlines()) == 1
