"""Date parsing and calendar fields as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored history dates are plain ISO days, optionally with a midnight time part.
STORED_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"


def parse_date_lenient(text: Column) -> Column:
    """ISO day text to a date; anything else, or an impossible day, gives null."""
    return F.when(
        text.rlike(STORED_DATE_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def parse_date_strict(text: Column) -> Column:
    """ISO day text to a date; a bad text fails the query (ANSI ``to_date``)."""
    return F.to_date(text, "yyyy-MM-dd")


def format_date(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def nan_to_null(value: Column) -> Column:
    """Vendor NaN prices become SQL null so that aggregates and filters see them as missing."""
    return F.nanvl(value, F.lit(None).cast("double"))


def day_of_week(day: Column) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(day).cast("int")


def week_of_year(day: Column) -> Column:
    """ISO-8601 week number."""
    return F.weekofyear(day).cast("int")


def is_month_end(day: Column) -> Column:
    """1 on the last calendar day of the month (not the last session)."""
    return (day == F.last_day(day)).cast("int")


def is_quarter_end(day: Column) -> Column:
    return ((day == F.last_day(day)) & (F.month(day) % 3 == 0)).cast("int")


def calendar_columns(day: Column) -> list[Column]:
    return [
        day_of_week(day).alias("day_of_week"),
        week_of_year(day).alias("week_of_year"),
        F.month(day).cast("int").alias("month"),
        F.quarter(day).cast("int").alias("quarter"),
        is_month_end(day).alias("is_month_end"),
        is_quarter_end(day).alias("is_quarter_end"),
    ]
