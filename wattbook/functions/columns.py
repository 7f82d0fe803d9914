"""Scalar column expressions: codes, dates, fiscal years, amounts and flags.

Every function returns a ``Column`` built from built-in Spark functions, so the work stays in
whole-stage generated code. Invalid input gives NULL rather than an error (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REST = 1 << 30  # "to the end of the string" for substring


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_code(c) -> Column:
    """A site or agency code read as a whole number after trimming edge spaces; NULL if unreadable.

    Utilities drop leading zeros, so codes are compared as numbers when matching meters to sites.
    """
    return F.trim(_col(c)).try_cast("bigint")


def _iso_date(year: Column, month: Column, day: Column) -> Column:
    """A date from text parts; NULL unless they are digits forming a valid calendar date."""
    text = F.concat(year, F.lit("-"), month, F.lit("-"), day)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def reading_day(c) -> Column:
    """Calendar day of ``MM/dd/yyyy...`` text by character position (month 1-2, day 4-5, year 7-10)."""
    c = _col(c)
    return _iso_date(F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2))


def reading_month(c) -> Column:
    """First day of the month of :func:`reading_day`."""
    return F.trunc(reading_day(c), "month")


def reading_hour(c) -> Column:
    """Hour of day (0-23) from characters 12-13 of the reading time text; NULL if unreadable."""
    text = F.substring(_col(c), 12, 2)
    hour = F.when(text.rlike(r"^[0-9]{2}$"), text.try_cast("int"))
    return F.when(hour <= 23, hour)


# Reading time text laid out as MM?dd?yyyy?HH?mm (any separator characters).
_MINUTE_LAYOUT = r"(?s)^[0-9]{2}.[0-9]{2}.[0-9]{4}.[0-9]{2}.[0-9]{2}"
_HOUR_LAYOUT = r"(?s)^[0-9]{2}.[0-9]{2}.[0-9]{4}.[0-9]{2}"


def _iso_text(c: Column, minute: Column) -> Column:
    return F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 4, 2),
                    F.lit(" "), F.substring(c, 12, 2), F.lit(":"), minute, F.lit(":00"))


def interval_start(c) -> Column:
    """Wall-clock start (TIMESTAMP_NTZ) of a reading: its day plus hour (12-13) and minute (15-16).

    One layout check and one validating cast: impossible dates, hours or minutes give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_MINUTE_LAYOUT), _iso_text(c, F.substring(c, 15, 2)).try_cast("timestamp_ntz"))


def interval_key(c) -> Column:
    """``yyyyMMddHHmm`` of a readable interval start as a number: an exact, zone-free sort key."""
    c = _col(c)
    digits = F.concat(F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2),
                      F.substring(c, 12, 2), F.substring(c, 15, 2))
    return F.when(interval_start(c).isNotNull(), digits.cast("bigint"))


def hour_start(c) -> Column:
    """Start of the clock hour of a reading: its day plus the hour from characters 12-13."""
    c = _col(c)
    return F.when(c.rlike(_HOUR_LAYOUT), _iso_text(c, F.lit("00")).try_cast("timestamp_ntz"))


def completion_day(c) -> Column:
    """Project completion date from ``MM/dd/yy`` or ``MM/dd/yyyy`` text, with any suffix.

    The year is characters 7-10 when those are four digits, else 2000 plus characters 7-8.
    Impossible dates are NULL.
    """
    c = _col(c)
    y4 = F.substring(c, 7, 4)
    y2 = F.substring(c, 7, 2)
    year = F.when(y4.rlike(r"^[0-9]{4}$"), y4).when(y2.rlike(r"^[0-9]{2}$"), F.concat(F.lit("20"), y2))
    return _iso_date(year, F.substring(c, 1, 2), F.substring(c, 4, 2))


def fiscal_bounds(label) -> tuple[Column, Column]:
    """First and last month of a ``YYYY-YY`` or ``YYYY-YYYY`` fiscal year (July to June).

    Two-digit end years mean 20YY. Any other text gives NULL bounds.
    """
    label = _col(label)
    pattern = r"^([0-9]{4})-([0-9]{2}|[0-9]{4})$"
    ok = label.rlike(pattern)
    first = F.regexp_extract(label, pattern, 1).try_cast("int")
    second_text = F.regexp_extract(label, pattern, 2)
    second = F.when(F.length(second_text) == 2, F.lit(2000) + second_text.try_cast("int")).otherwise(
        second_text.try_cast("int")
    )
    start = F.when(ok, F.make_date(first, F.lit(7), F.lit(1)))
    end = F.when(ok, F.make_date(second, F.lit(6), F.lit(1)))
    return start, end


def epoch_seconds(c) -> Column:
    """Whole epoch seconds from text; NULL when empty, not an integer, or outside years 1 to 9999."""
    text = F.trim(_col(c))
    secs = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return F.when(secs.between(-62135596800, 253402300799), secs)


def epoch_day(c) -> Column:
    """UTC calendar date of epoch-seconds text, independent of the session time zone."""
    secs = epoch_seconds(c)
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(secs / 86400).cast("int"))


def _utc_clock(secs: Column) -> tuple[Column, Column, Column]:
    of_day = secs - F.floor(secs / 86400) * 86400
    return (F.floor(of_day / 3600), F.floor((of_day % 3600) / 60), of_day % 60)


def epoch_to_text(c) -> Column:
    """Epoch-seconds text as ``yyyy-MM-dd HH:mm:ss`` in UTC; NULL when empty or unreadable."""
    secs = epoch_seconds(c)
    day = epoch_day(c)
    h, m, s = _utc_clock(secs)
    return F.when(secs.isNotNull(), F.format_string("%s %02d:%02d:%02d", day.cast("string"), h, m, s))


def epoch_to_reading_text(c) -> Column:
    """Epoch-seconds text as the utility's ``MM/dd/yyyy HH:mm`` UTC wall clock; NULL if unreadable."""
    secs = epoch_seconds(c)
    day = epoch_day(c)
    h, m, _ = _utc_clock(secs)
    return F.when(
        secs.isNotNull(),
        F.format_string("%02d/%02d/%04d %02d:%02d", F.month(day), F.dayofmonth(day), F.year(day), h, m),
    )


def clean_amount(c, prefix_len: int = 3, dtype: str = "decimal(28,2)") -> Column:
    """Money text such as ``US$1,234.50``: drop ``prefix_len`` leading characters and all commas,
    ignore edge spaces, and read the rest as a decimal (NULL when unreadable)."""
    rest = F.substring(_col(c), prefix_len + 1, _REST)
    return F.trim(F.regexp_replace(rest, ",", "")).try_cast(dtype)


def whole_units(c) -> Column:
    """A number truncated toward zero and written as plain digits; NULL stays NULL."""
    return _col(c).cast("bigint").cast("string")


def fallback(primary, secondary) -> Column:
    """The primary value, or the secondary one where it is NULL."""
    return F.coalesce(_col(primary), _col(secondary))


def yes_no(condition: Column) -> Column:
    """``'y'`` when the condition holds, ``'n'`` when it is false or NULL."""
    return F.when(condition, F.lit("y")).otherwise(F.lit("n"))
