"""Exchange sessions from weekdays and a supplied exception calendar.

A session is a Monday-to-Friday day not listed as a holiday; an early close is
a shortened session. The session table is bounded by the calendar span (at most
366 rows a year) and never by data volume, so joining it by broadcast is safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOLIDAY = "holiday"
EARLY_CLOSE = "early_close"


def strip(text):
    """The text without white space of any kind around it."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def normalise_symbol(raw):
    """Requested symbols ignore case and surrounding white space."""
    return F.upper(strip(raw))


def exception_days(exceptions: DataFrame) -> DataFrame:
    """(date, kind) with kind trimmed and lower-cased, repeated lines once."""
    return exceptions.select("date", F.lower(strip(F.col("kind"))).alias("kind")).distinct()


def calendar_days(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every calendar day in [start, end], generated in parallel from a range."""
    first = dt.date.fromisoformat(start)
    last = dt.date.fromisoformat(end)
    n = (last - first).days + 1
    return spark.range(max(n, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    )


def is_weekday(day):
    return F.weekday(day) < 5


def trading_sessions(exceptions: DataFrame, start: str, end: str) -> DataFrame:
    """One row per session in [start, end]: date, early_close."""
    spark = exceptions.sparkSession
    kinds = exception_days(exceptions)
    holidays = kinds.where(F.col("kind") == HOLIDAY).select("date")
    early = kinds.where(F.col("kind") == EARLY_CLOSE).select("date").distinct().withColumn("_early", F.lit(True))
    days = calendar_days(spark, start, end).where(is_weekday(F.col("date")))
    return (
        days.join(F.broadcast(holidays), "date", "left_anti")
        .join(F.broadcast(early), "date", "left")
        .select("date", F.coalesce(F.col("_early"), F.lit(False)).alias("early_close"))
    )


def closed_or_short_days(exceptions: DataFrame) -> DataFrame:
    """Listed days on which a full-day refresh must not run."""
    return (
        exception_days(exceptions)
        .where(F.col("kind").isin(HOLIDAY, EARLY_CLOSE))
        .select("date")
        .distinct()
    )


def full_day_gate(requests: DataFrame, exceptions: DataFrame, *more: str) -> DataFrame:
    """Refresh requests whose run date (as_of) is a full session.

    Only as_of counts: a weekday that is neither a holiday nor an early close.
    Output: request_id, symbol (trimmed, upper-cased), as_of, and the columns named in ``more``.
    """
    blocked = closed_or_short_days(exceptions).withColumnRenamed("date", "as_of")
    return (
        requests.where(is_weekday(F.col("as_of")))
        .join(F.broadcast(blocked), "as_of", "left_anti")
        .select("request_id", normalise_symbol(F.col("symbol")).alias("symbol"), "as_of", *more)
    )
