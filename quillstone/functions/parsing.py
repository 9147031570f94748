"""Column expressions that turn raw text into typed values.

All of them are built-in Spark expressions (no Python per row) and return NULL for
anything they do not recognise instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-time shapes: "yyyy-MM-dd HH:mm:ss", ISO with T, optional fraction and Z, or a bare date.
ORDER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z)?$"

# ISO-8601 date-time of a message: T or space, optional fraction, no zone (read as UTC).
MESSAGE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c, case: str | None = "lower") -> Column:
    """Trim surrounding spaces and optionally fold case (NULL stays NULL)."""
    t = F.trim(col_of(c))
    if case == "lower":
        return F.lower(t)
    if case == "upper":
        return F.upper(t)
    return t


def parse_order_time(c) -> Column:
    """Order timestamps in the three accepted shapes (UTC); anything else is NULL."""
    s = col_of(c)
    return F.when(s.rlike(ORDER_TIME_PATTERN), F.try_to_timestamp(s))


def parse_message_time(c) -> Column:
    """ISO-8601 date-time with optional T and fraction, read as UTC; NULL otherwise."""
    s = col_of(c)
    return F.when(s.rlike(MESSAGE_TIME_PATTERN), F.try_to_timestamp(F.regexp_replace(s, "T", " ")))


def parse_day_first_or_iso_date(c) -> Column:
    """``yyyy-MM-dd`` or ``dd/MM/yyyy``; NULL when neither parses."""
    s = F.trim(col_of(c))
    return F.coalesce(
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd")),
        F.when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "dd/MM/yyyy")),
    )


def parse_iso_date(c) -> Column:
    """Strict ``yyyy-MM-dd`` calendar date; NULL otherwise."""
    s = col_of(c)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def to_cents(c) -> Column:
    """A double amount as decimal(18,2), rounded half up."""
    return F.round(col_of(c).cast("decimal(38,10)"), 2).cast("decimal(18,2)")


def utc_date(c) -> Column:
    return F.to_date(col_of(c))


def hex_prefix_int(c, digits: int = 8) -> Column:
    """The first ``digits`` hex digits of MD5 of a string, read as an integer."""
    return F.conv(F.substring(F.md5(col_of(c)), 1, digits), 16, 10).cast("bigint")


def sha256_prefix(c, digits: int = 16) -> Column:
    return F.substring(F.sha2(col_of(c), 256), 1, digits)
