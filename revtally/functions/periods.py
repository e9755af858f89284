"""Report periods as column expressions.

A report is made for a date ``as_of``.  Its week runs over the seven days before it,
``[as_of - 7 days 00:00, as_of 00:00)``, whatever the weekday; its quarter is the
calendar quarter holding ``as_of``.  All bounds are dates; a timestamp belongs to a
period when its date does, so periods can be joined on the review's day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK_DAYS = 7
# Separator of the two dates in a period label: space, en dash entity, space.
LABEL_SEPARATOR = " &ndash; "
DATE_PATTERN = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(as_of, days: int = WEEK_DAYS) -> Column:
    return F.date_sub(_col(as_of), days)


def quarter_number(d) -> Column:
    return F.quarter(_col(d))


def quarter_start(d) -> Column:
    return F.trunc(_col(d), "quarter")


def quarter_end(d) -> Column:
    return F.last_day(F.add_months(F.trunc(_col(d), "quarter"), 2))


def next_quarter_start(d) -> Column:
    return F.add_months(F.trunc(_col(d), "quarter"), 3)


def day_of(ts) -> Column:
    """The calendar date of a TIMESTAMP_NTZ value."""
    return F.to_date(_col(ts))


def midnight(d) -> Column:
    """00:00 of a date, as TIMESTAMP_NTZ, for comparisons with review timestamps."""
    return F.to_timestamp_ntz(F.date_format(_col(d), DATE_PATTERN))


def utc_instant(ts) -> Column:
    """The TIMESTAMP whose UTC wall clock equals a TIMESTAMP_NTZ value (or a date at
    00:00), whatever the session time zone, for event-time windows and watermarks."""
    t = _col(ts)
    return F.make_timestamp_ltz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.date_part(F.lit("SECOND"), t), F.lit("UTC")
    )


def week_ending_monday(ts) -> Column:
    """The first Monday m with m 00:00 later than the timestamp: the end of the
    Monday-ending week that holds it."""
    return F.next_day(day_of(ts), "Mon")


def iso_date(d) -> Column:
    return F.date_format(_col(d), DATE_PATTERN)


def period_label(start, end) -> Column:
    return F.concat(iso_date(start), F.lit(LABEL_SEPARATOR), iso_date(end))


def with_week_window(periods: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Add ``week_start`` and ``week_end``; the data of the week is
    ``[week_start 00:00, week_end 00:00)``."""
    return periods.withColumn("week_start", week_start("as_of", days)).withColumn("week_end", F.col("as_of"))


def with_quarter_bounds(periods: DataFrame) -> DataFrame:
    """Add ``quarter`` (1-4), ``quarter_start`` and ``quarter_end`` (last day)."""
    return (
        periods.withColumn("quarter", quarter_number("as_of"))
        .withColumn("quarter_start", quarter_start("as_of"))
        .withColumn("quarter_end", quarter_end("as_of"))
    )


def with_period_labels(periods: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Add ``week_label`` and ``quarter_label``, two ISO dates joined by an en dash."""
    return periods.withColumn("week_label", period_label(week_start("as_of", days), "as_of")).withColumn(
        "quarter_label", period_label(quarter_start("as_of"), quarter_end("as_of"))
    )
