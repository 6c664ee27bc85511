"""Lenient time parsing: epoch text, phone readable dates, stored ledger text and ISO strings.

Every function returns NULL for a value it cannot read; none of them throws under ANSI mode.
Zone-less text is read as UTC, so the session zone must be UTC (see ``session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_or_null

#: Epoch values above this are milliseconds, others seconds.
MILLIS_THRESHOLD = 10**10
#: Largest epoch millisecond value accepted (end of year 9999); larger values are unreadable.
MAX_EPOCH_MILLIS = 253402300799999

#: Phone backups write readable dates in the phone's zone.
PHONE_ZONE = "+05:30"
READABLE_FORMAT = "MMM d, yyyy h:mm:ss a"


def _ts(text: Column, fmt: str) -> Column:
    return F.try_to_timestamp(text, F.lit(fmt))


def epoch_text(text: Column) -> Column:
    """All-digit text as an epoch: above 10^10 milliseconds, else seconds. Each value decides its own unit."""
    digits = strip_or_null(text)
    as_num = F.when(digits.rlike(r"^[0-9]{1,18}$"), digits.try_cast("bigint"))
    millis = F.when(as_num > MILLIS_THRESHOLD, as_num).otherwise(as_num * 1000)
    return F.when(millis <= MAX_EPOCH_MILLIS, F.timestamp_millis(millis))


def readable_phone_date(text: Column, zone: str = PHONE_ZONE) -> Column:
    """``Mar 2, 2025 8:31:11 PM`` in the phone's zone, as a UTC timestamp. English months, any case."""
    trimmed = strip_or_null(text)
    return _ts(F.concat(trimmed, F.lit(" " + zone)), READABLE_FORMAT + " XXX")


def backup_message_time(date_text: Column, readable_text: Column) -> Column:
    """Message time of a phone-backup row: epoch text first, else the readable date."""
    return F.coalesce(epoch_text(date_text), readable_phone_date(readable_text))


def iso_text(text: Column) -> Column:
    """ISO-8601 text; an offset or ``Z`` is honoured, none means UTC. Fractional seconds allowed."""
    t = strip_or_null(text)
    return F.coalesce(
        _ts(t, "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"),
        _ts(t, "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"),
        _ts(t, "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"),
        _ts(t, "yyyy-MM-dd HH:mm:ss[.SSSSSS]"),
        _ts(t, "yyyy-MM-dd'T'HH:mm[XXX]"),
        _ts(t, "yyyy-MM-dd HH:mm"),
    )


def ledger_date(text: Column) -> Column:
    """Stored ledger date: ``YYYY-MM-DD HH:MM:SS`` as UTC, or ISO with an offset converted to UTC."""
    t = strip_or_null(text)
    return F.coalesce(
        _ts(t, "yyyy-MM-dd HH:mm:ss"),
        _ts(t, "yyyy-MM-dd'T'HH:mm:ssXXX"),
        _ts(t, "yyyy-MM-dd'T'HH:mm:ss"),
    )


def payload_time(text: Column) -> Column:
    """Time of a pushed message: epoch digits (seconds or milliseconds) or ISO text."""
    t = strip_or_null(text)
    return F.when(t.rlike(r"^[0-9]+$"), epoch_text(t)).otherwise(iso_text(t))


def export_cell_time(text: Column) -> Column:
    """A time cell of an uploaded export: epoch, ISO, day-first, ``dd-MMM-yyyy`` or a phone readable date.

    Zone-less text is UTC, including the readable form here, since an export carries no zone.
    """
    t = strip_or_null(text)
    return (F.when(t.rlike(r"^[0-9]+$"), epoch_text(t))
            .otherwise(F.coalesce(
                iso_text(t),
                _ts(t, "d/M/yyyy H:mm"),
                _ts(t, "d-MMM-yyyy"),
                _ts(t, READABLE_FORMAT),
            )))
