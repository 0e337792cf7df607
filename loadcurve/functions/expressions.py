"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation.  Hour, day and month buckets are computed with epoch
arithmetic, which makes them independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An hour as the API writes it: four-digit year, two-digit month and day, 'T',
# two-digit hour.
# The patterns end in \z, because $ also matches before a final line break.
PERIOD_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}\z"

# A reading as plain decimal text: optional sign, digits with an optional
# fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Text of the one non-number that is still read as a double.
NAN_TEXT = "NaN"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(p: Column, start: int, length: int) -> Column:
    return F.substring(p, start, length).try_cast("int")


def valid_period(period: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-ddTHH`` naming a real hour.

    NULL, a one-digit month, a space instead of 'T', a trailing 'Z', day 30 of
    February or hour 24 are all invalid.  Never NULL.  The calendar check is
    integer arithmetic on the parts, so no date parser runs per row.
    """
    p = _col(period)
    shape = F.coalesce(F.regexp_like(p, F.lit(PERIOD_PATTERN)), F.lit(False))
    year, month, day, hour = _part(p, 1, 4), _part(p, 6, 2), _part(p, 9, 2), _part(p, 12, 2)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = (F.when(month == 2, F.when(leap, 29).otherwise(28))
                  .when(month.isin(4, 6, 9, 11), 30)
                  .otherwise(31))
    calendar = ((month >= 1) & (month <= 12) & (day >= 1) & (day <= month_days)
                & (hour <= 23) & (year >= 1))
    return shape & F.coalesce(calendar, F.lit(False))


def _idiv(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def _epoch_day(year: Column, month: Column, day: Column) -> Column:
    """Days since 1970-01-01 of a proleptic Gregorian date, by integer
    arithmetic (the days-from-civil rule), so no date value is built."""
    y = year - F.when(month <= 2, 1).otherwise(0)
    era = _idiv(y, 400)
    yoe = y - era * 400
    mp = F.when(month > 2, month - 3).otherwise(month + 9)
    doy = _idiv(mp * 153 + 2, 5) + day - 1
    doe = yoe * 365 + _idiv(yoe, 4) - _idiv(yoe, 100) + doy
    return era * 146097 + doe - 719468


def period_hour_unchecked(period: Column | str) -> Column:
    """The period as a UTC instant, for text already known to be valid."""
    p = _col(period)
    days = _epoch_day(_part(p, 1, 4), _part(p, 6, 2), _part(p, 9, 2))
    return F.timestamp_seconds(days * SECONDS_PER_DAY + _part(p, 12, 2) * SECONDS_PER_HOUR)


def period_hour(period: Column | str) -> Column:
    """The period as a UTC instant; NULL unless ``valid_period``."""
    return F.when(valid_period(period), period_hour_unchecked(period))


# Characters trimmed around a reading: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def parse_number(text: Column | str) -> Column:
    """Read a reading's text as a double.

    White space around the number is ignored.  Anything that is not a plain
    decimal number is NULL, except the text ``NaN``, which becomes
    not-a-number; Spark orders it above every other double.
    """
    t = strip_space(text)
    return (F.when(F.regexp_like(t, F.lit(NUMBER_PATTERN)), t.try_cast("double"))
            .when(t == F.lit(NAN_TEXT), F.lit(float("nan"))))


def epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_col(ts))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_day(ts), "month")


def days_in_month(month: Column | str) -> Column:
    return F.dayofmonth(F.last_day(_col(month)))


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return F.floor((epoch_seconds(end) - epoch_seconds(start)) / SECONDS_PER_HOUR)


def round_half_up(value: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, as a double."""
    return F.round(_col(value), places).cast("double")


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def decoded_path(path: Column | str) -> Column:
    """A file's path as it is named, from the percent-encoded form in Spark's file metadata."""
    # Decoding turns a plus sign into a space, so it is encoded first.
    return F.url_decode(F.replace(_col(path), F.lit("+"), F.lit("%2B")))
