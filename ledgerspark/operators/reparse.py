"""Parsing the messages of stored transactions again, to correct a ledger that older rules have filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_text
from ..functions.timestamps import ledger_date
from .messages import classify_messages
from .store import cents

#: What a message gives, in the order in which changes are named.
FIELDS = ["amount", "category", "date", "merchant", "transaction_type"]


def parse_again(ledger: DataFrame) -> DataFrame:
    """Each ledger row as ``stored``, with the parse outcome of its message in the columns of ``classify_messages``.

    The stored date stands for the message's time and the stored merchant for its sender. Write the result before
    comparing it, so that the text rules run once.
    """
    stored = ledger.select(F.struct(*[F.col(f"`{c}`") for c in ledger.columns]).alias("stored"))
    messages = stored.select("stored", F.col("stored.original_message").alias("body"), F.col("stored.merchant").alias("sender"),
                             ledger_date(F.col("stored.date")).alias("ts"))
    return classify_messages(messages, "ts").select("stored", "path", *FIELDS)


def _differs(field: str) -> Column:
    """Dates differ by the second, amounts by the cent, texts exactly; no merchant is the same as an empty one."""
    new, old = F.col(field), F.col(f"stored.{field}")
    if field == "date":
        new, old = F.date_trunc("second", new), ledger_date(old)
    elif field == "amount":
        new, old = cents(new), cents(old)
    elif field == "merchant":
        new, old = F.coalesce(new, F.lit("")), F.coalesce(old, F.lit(""))
    return ~new.eqNullSafe(old)


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Adds ``outcome`` (``no_message``, ``no_transaction``, ``changed`` or ``same``) and ``changed_fields``.

    The parsed fields are NULL where the message gives no transaction.
    """
    blank = F.coalesce(strip_text(F.col("stored.original_message")), F.lit("")) == ""
    found = ~blank & F.col("path").isNotNull()
    changed = F.array_compact(F.array(*[F.when(found & _differs(f), F.lit(f)) for f in FIELDS]))
    outcome = (F.when(blank, "no_message").when(~found, "no_transaction").when(F.size(changed) > 0, "changed").otherwise("same"))
    return parsed.select("stored", outcome.alias("outcome"), changed.alias("changed_fields"), *[F.when(found, F.col(f)).alias(f) for f in FIELDS])


def corrected_ledger(outcomes: DataFrame) -> DataFrame:
    """The ledger with the changed fields replaced; every other value, and rows without a new transaction, stay as stored."""
    new = {f: F.col(f) for f in FIELDS} | {"date": F.date_format("date", "yyyy-MM-dd HH:mm:ss"), "amount": F.col("amount").cast("double")}

    def value(column: str) -> Column:
        old = F.col(f"stored.`{column}`")
        return F.when(F.array_contains("changed_fields", column), new[column]).otherwise(old).alias(column) if column in new else old.alias(column)

    return outcomes.select(*[value(c) for c in outcomes.schema["stored"].dataType.names])
