"""Pushed-message payloads (JSON or form-encoded) reduced to body, sender, message id and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import payload_time

#: Payload keys per field, in priority order (case-sensitive).
BODY_KEYS = ["Body", "body", "message"]
SENDER_KEYS = ["From", "from", "sender"]
ID_KEYS = ["MessageSid", "message_sid", "id"]
TIME_KEYS = ["Timestamp", "timestamp", "date", "received_at"]


def payload_map(content_type: Column, payload: Column) -> Column:
    """The payload as ``map<string,string>``; a repeated key keeps its last value.

    JSON when the content type names ``application/json``; otherwise form encoding, where ``+`` is a
    space and percent escapes are decoded. Requires ``spark.sql.mapKeyDedupPolicy=LAST_WIN``.
    """
    # The JSON reader keeps repeated keys side by side; building the map anew applies the policy to them.
    as_json = F.map_from_entries(F.map_entries(F.from_json(payload, "map<string,string>")))
    def pair(kv: Column) -> Column:
        eq = F.instr(kv, "=")
        value = F.when(eq > 0, F.substring(kv, eq + 1, F.length(kv))).otherwise(F.lit(""))
        return F.struct(F.try_url_decode(F.substring_index(kv, "=", 1)).alias("key"),
                        F.try_url_decode(value).alias("value"))

    pairs = F.transform(F.split(payload, "&"), pair)
    form = F.map_from_entries(F.filter(pairs, lambda p: p["key"].isNotNull() & (p["key"] != "")))
    return F.when(F.lower(content_type).contains("application/json"), as_json).otherwise(form)


def first_present(entries: Column, keys: list[str]) -> Column:
    """The value of the first key whose value is non-empty."""
    return F.coalesce(*[F.nullif(F.try_element_at(entries, F.lit(k)), F.lit("")) for k in keys])


def normalize_payloads(deliveries: DataFrame) -> DataFrame:
    """One row per delivery: body, sender, message id and received time (the arrival when absent)."""
    staged = deliveries.withColumn("_m", payload_map(F.col("content_type"), F.col("payload")))
    return staged.select(
        "delivery_id", "user_id",
        first_present(F.col("_m"), BODY_KEYS).alias("body"),
        first_present(F.col("_m"), SENDER_KEYS).alias("sender"),
        first_present(F.col("_m"), ID_KEYS).alias("message_id"),
        F.coalesce(payload_time(first_present(F.col("_m"), TIME_KEYS)),
                   F.col("arrived_at").cast("timestamp")).alias("received_at"),
        F.col("arrived_at").cast("timestamp").alias("arrived_at"),
    )
