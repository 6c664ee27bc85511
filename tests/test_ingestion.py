"""Ingestion: repeated runs, cents, repeated keys, wide exports and users without a name. All rows are made up for the tests."""

import datetime as dt
from ledgerspark.plans import files
from ledgerspark.sources.payloads import normalize_payloads

ROW = "user_id string, date timestamp, amount double, transaction_type string, category string, merchant string, original_message string"


def parsed(spark, *amounts):
    return spark.createDataFrame([("u", dt.datetime(2025, 1, 2), a, "Expense", "Food", "M", "msg") for a in amounts], ROW)


def test_a_repeated_json_key_keeps_its_last_value(spark):
    rows = [(1, "u", "application/json", '{"Body":"a","Body":"b"}', dt.datetime(2025, 1, 1))]
    deliveries = spark.createDataFrame(rows, "delivery_id long, user_id string, content_type string, payload string, arrived_at timestamp")
    assert normalize_payloads(deliveries).first().body == "b"


def test_a_header_may_have_any_number_of_columns(spark, tmp_path):
    folder = tmp_path / "exports" / "upload_id=1"
    folder.mkdir(parents=True)
    names = ['"odd, ""name"""', *[f"n{k}" for k in range(67)], "body", "date"]
    (folder / "a.csv").write_text(",".join(names) + "\r\n" + ",".join(f"v{k}" for k in range(70)) + "\r\n")
    export = files.Exports(spark, str(tmp_path / "exports"))
    assert export.bindings.first().accepted
    fields = export.records.first().fields
    assert len(fields) == 70 and (fields["body"], fields["date"]) == ("v68", "v69")
