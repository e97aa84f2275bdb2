"""Numbers and dates held in text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DIGITS_PATTERN = r"\A[0-9]+\z"
# Spreadsheet day serials count days from 1899-12-30; serials below 60 are
# one day later, because the 1900 system counts a 29 February 1900 that never was.
SERIAL_EPOCH = "1899-12-30"
SERIAL_LEAP_BUG_LIMIT = 60
# Serial of 9999-12-31, the last representable day.
SERIAL_MAX = 2958465


def parse_decimal(c: Column) -> Column:
    """The number in a decimal cell, null for anything else."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_int(c: Column) -> Column:
    """Signed ASCII integer text as int; null if not an integer or out of range."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_long(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def serial_to_date(c: Column) -> Column:
    """Day serial text (ASCII digits) to a date; null when not digits or
    outside years 1 to 9999."""
    n = F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))
    ok = n.isNotNull() & (n <= SERIAL_MAX)
    shift = F.when(n < SERIAL_LEAP_BUG_LIMIT, n + 1).otherwise(n)
    return F.when(ok, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), shift.cast("int")))


def date_to_serial(d: Column) -> Column:
    """Inverse of :func:`serial_to_date` as text."""
    m = F.datediff(d, F.lit(SERIAL_EPOCH).cast("date"))
    return F.when(m <= SERIAL_LEAP_BUG_LIMIT, m - 1).otherwise(m).cast("string")


def partial_date(c: Column) -> Column:
    """Release date text to a date: ``YYYY`` is 1 January; a ``YYYY-MM-DD``
    prefix is that day with month or day 00 read as 01; null when impossible,
    for year 0000 and for anything else."""
    ymd = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})"
    y = F.regexp_extract(c, ymd, 1)
    m = F.regexp_extract(c, ymd, 2)
    d = F.regexp_extract(c, ymd, 3)
    m1 = F.when(m == "00", F.lit("01")).otherwise(m)
    d1 = F.when(d == "00", F.lit("01")).otherwise(d)
    text = (
        F.when(c.rlike(r"\A[0-9]{4}\z"), F.concat(c, F.lit("-01-01")))
        .when(y != "", F.concat_ws("-", y, m1, d1))
    )
    return F.when(~text.startswith("0000"), F.try_to_date(text, "yyyy-MM-dd"))
