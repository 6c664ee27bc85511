"""Message-to-transaction stages: from phone-backup rows to at most one ledger record per message.

Every stage is narrow (no shuffle): it adds columns or filters rows. ``parse_messages`` evaluates
the primary and fallback rules in one projection and keeps the first record that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import extraction as X
from ..functions.text import strip_or_null, strip_text
from ..functions.timestamps import backup_message_time

MESSAGE_COLUMNS = ["user_id", "backup_file", "kind", "date", "readable_date", "sender", "contact_name",
                   "body", "type"]
RECORD_COLUMNS = ["user_id", "backup_file", "original_message", "sender", "date", "amount",
                  "transaction_type", "category", "merchant"]


def _mms_body(parts: Column, sub: Column) -> Column:
    texts = F.transform(
        F.filter(parts, lambda p: F.lower(F.coalesce(p["ct"], F.lit(""))).startswith("text/")
                 & (strip_text(p["text"]) != "")),
        lambda p: p["text"])
    joined = F.when(F.size(texts) > 0, strip_or_null(F.array_join(texts, " ")))
    return F.coalesce(joined, strip_text(sub))


def _mms_sender(addrs: Column, address: Column) -> Column:
    from_addr = F.filter(addrs, lambda a: a["type"] == "137")
    return F.coalesce(
        F.when(F.size(from_addr) > 0, F.coalesce(F.try_element_at(from_addr, F.lit(1))["address"], F.lit(""))),
        F.when(F.size(addrs) > 0, F.coalesce(F.try_element_at(addrs, F.lit(1))["address"], F.lit(""))),
        address)


def backup_messages(phone_backup: DataFrame) -> DataFrame:
    """One message per backup row: SMS rows as written (sender = address); MMS body from text parts
    (else the subject), sender from the from-address (type 137), type from the message box.
    Repeated rows are kept."""
    is_mms = F.col("kind") == "mms"
    return phone_backup.select(
        "user_id", "backup_file", "kind", "date", "readable_date",
        F.when(is_mms, _mms_sender(F.col("addrs"), F.col("address"))).otherwise(F.col("address")).alias("sender"),
        "contact_name",
        F.when(is_mms, _mms_body(F.col("parts"), F.col("sub"))).otherwise(F.col("body")).alias("body"),
        F.when(is_mms, F.coalesce(F.col("msg_box"), F.col("type"))).otherwise(F.col("type")).alias("type"),
    )


def with_message_time(messages: DataFrame) -> DataFrame:
    """Adds ``ts``: epoch text (seconds or milliseconds, decided per row), else the readable date."""
    return messages.withColumn("ts", backup_message_time(F.col("date"), F.col("readable_date")))


def with_text(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``text`` (the stripped body, NULL as empty) and ``lowered``."""
    return df.withColumn("text", strip_text(F.col(body))).withColumn("lowered", F.lower(F.col("text")))


# --- single-rule stages ----------------------------------------------------------------------

def drop_noise(df: DataFrame) -> DataFrame:
    """Keeps messages that are not rich cards, declined or future debits, or bare opt-out promotions."""
    return with_text(df).filter(~X.is_noise(F.col("lowered")))


def extract_amounts(df: DataFrame) -> DataFrame:
    return with_text(df).withColumn("amount", X.primary_amount(F.col("text")))


def detect_transactions(df: DataFrame) -> DataFrame:
    """Keeps messages with a primary amount and a whole-token direction word."""
    t = with_text(df)
    lowered = F.col("lowered")
    return t.filter(X.primary_amount(F.col("text")).isNotNull()
                    & (X.has_expense_word(lowered) | X.has_income_word(lowered)))


def extract_direction(df: DataFrame) -> DataFrame:
    return with_text(df).withColumn("transaction_type", X.primary_direction(F.col("lowered")))


def extract_merchants(df: DataFrame) -> DataFrame:
    t = with_text(df).withColumn("_dir", X.primary_direction(F.col("lowered")))
    return t.withColumn("merchant", X.primary_merchant(F.col("text"), F.col("_dir"))).drop("_dir")


def extract_dates(df: DataFrame, message_time: str = "ts") -> DataFrame:
    return with_text(df).withColumn("date", X.transaction_date(F.col("text"), F.col(message_time)))


def detect_financial(df: DataFrame) -> DataFrame:
    t = with_text(df)
    return t.filter(X.is_financial(F.col("lowered"), F.col("text")))


def fallback_amounts(df: DataFrame) -> DataFrame:
    return with_text(df).withColumn("amount", X.fallback_amount(F.col("text")))


def fallback_direction(df: DataFrame) -> DataFrame:
    return with_text(df).withColumn("transaction_type", X.fallback_direction(F.col("lowered")))


def fallback_merchants(df: DataFrame) -> DataFrame:
    return with_text(df).withColumn("merchant", X.fallback_merchant(F.col("text")))


def categorize_keywords(df: DataFrame, text: str = "text", out: str = "category") -> DataFrame:
    return X.with_keyword_category(df, text, out)


# --- whole records ---------------------------------------------------------------------------

def classify_messages(df: DataFrame, message_time: str = "ts", strict: bool = False) -> DataFrame:
    """Adds the parse outcome of every message without dropping any.

    Columns added: ``text``, ``path`` (``primary``, ``fallback`` or NULL) and the record fields
    ``amount, transaction_type, merchant, date, category`` (NULL when ``path`` is NULL).

    Rules: the primary record when the primary gate passes (no noise, a primary amount and a
    direction word); else the fallback record when the fallback gate passes (no institutional
    pattern, a financial word and a fallback amount). With ``strict``, noise and institutional
    messages give no record on either path, and the primary amount prefers a number after a marker.
    """
    t = with_text(df)
    text, lowered, ts = F.col("text"), F.col("lowered"), F.col(message_time)
    sender = strip_text(F.col("sender"))
    # Each stage uses the columns of the one before, so that no rule runs twice for a message.
    # Stage 1: what the primary gate needs.
    staged = t.withColumns({
        "_p_amount": X.strict_amount(text) if strict else X.primary_amount(text),
        "_expense": X.has_expense_word(lowered),
        "_income": X.has_income_word(lowered),
        "_noise": X.is_noise(lowered),
        "_sender": sender,
    })
    dropped = F.col("_noise") | X.is_institutional(lowered) if strict else F.col("_noise")
    staged = staged.withColumn(
        "_p_ok", F.col("_p_amount").isNotNull() & (F.col("_expense") | F.col("_income")) & ~dropped)
    # Stage 2: the fallback gate, where the primary one fails; then the direction.
    fb_ok = ~F.col("_p_ok") & X.has_financial_wording(lowered)
    if strict:
        fb_ok = fb_ok & ~F.col("_noise")
    staged = staged.withColumn("_f_amount", F.when(fb_ok, X.fallback_amount(text)))
    path = F.when(F.col("_p_ok"), F.lit("primary")).when(F.col("_f_amount").isNotNull(), F.lit("fallback"))
    staged = staged.withColumn("path", path)
    staged = staged.withColumn(
        "transaction_type",
        F.when(F.col("path") == "primary", X.direction_of(lowered, F.col("_expense"), F.col("_income")))
        .when(F.col("path") == "fallback", X.fallback_direction(lowered)))
    # Stage 3: merchant, date, category.
    p_merchant = X.primary_merchant(text, F.col("transaction_type"))
    staged = staged.withColumn(
        "_raw_merchant",
        F.when(F.col("path") == "primary", p_merchant)
        .when(F.col("path") == "fallback", X.fallback_merchant(text)))
    category_text = F.when(F.col("path") == "primary",
                           F.concat(F.coalesce(F.col("_raw_merchant"), F.lit("")), F.lit(" "), text)
                           ).when(F.col("path") == "fallback", text)
    staged = staged.withColumns({"_cat_text": category_text,
                                 "_day": F.when(F.col("path") == "primary", X.date_wording(text))})
    staged = X.with_keyword_category(staged, "_cat_text", "category", when=F.col("path").isNotNull())
    out = staged.withColumns({
        "amount": F.when(F.col("path") == "primary", F.col("_p_amount"))
                   .when(F.col("path") == "fallback", F.col("_f_amount")),
        "merchant": F.when(F.col("path").isNotNull(),
                           F.coalesce(F.nullif(F.col("_raw_merchant"), F.lit("")), F.col("_sender"))),
        "date": F.when(F.col("path") == "primary", X.transaction_date(F.col("_day"), ts))
                 .when(F.col("path") == "fallback", ts),
    })
    return (out.drop("_p_amount", "_expense", "_income", "_noise", "_p_ok", "_f_amount", "_raw_merchant", "_cat_text", "_day", "lowered")
            .withColumn("sender", F.col("_sender")).drop("_sender"))


def records_only(classified: DataFrame, dated: bool = False) -> DataFrame:
    """The rows that give a record; with ``dated``, only those with a date and an amount, which can be booked.

    A plain filter on these columns would be pushed below the projections that compute them, so every
    rule would run twice (once in the filter, once in the projection), and planning would take longer than the work. Filtering on the output of
    an outer generator keeps the rules in one projection, evaluated once per message.
    """
    needed = F.col("path").isNotNull()
    if dated:
        needed = needed & F.col("date").isNotNull() & F.col("amount").isNotNull()
    marker = F.when(needed, F.array(F.lit(True)))
    return (classified.select("*", F.explode_outer(marker).alias("_has_record"))
            .filter(F.col("_has_record")).drop("_has_record"))


def parse_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Every backup message to at most one transaction: the primary record, else the fallback one.

    ``messages`` has the ``backup_messages`` columns. Repeated messages give repeated rows; ``date``
    is NULL when the message time is unreadable and the body has no date.
    """
    classified = classify_messages(with_message_time(messages), "ts", strict)
    return records_only(classified).select(
        "user_id", "backup_file", F.col("text").alias("original_message"), "sender", "date",
        "amount", "transaction_type", "category", "merchant")
