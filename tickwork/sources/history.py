"""Stored bar history: lenient loading, de-duplication and quarantine.

The stored history is text-dated and dirty: junk or impossible dates, repeated
header lines, exact repeats and the same (symbol, date) with two prices. Loading
keeps one bar per (symbol, date) and sends the rows it cannot use to quarantine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwork.functions.dates import nan_to_null, parse_date_lenient
from tickwork.schema import BAR_COLUMNS, PRICE_COLUMNS


def typed_history_rows(stored: DataFrame) -> DataFrame:
    """Every stored row with its parsed date (null when unreadable) and NaN prices as null."""
    return stored.select(
        "symbol",
        "trade_date",
        parse_date_lenient(F.col("trade_date")).alias("date"),
        *[nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("bigint").alias("volume"),
    )


def load_history(stored: DataFrame) -> DataFrame:
    """One bar per (symbol, date) from the stored history rows.

    Rows whose date text is not a real ISO day are dropped. When several rows
    remain for a day, the one with the greatest (close, high, low, open, volume)
    wins, null lowest, so exact repeats collapse and the choice does not depend
    on row order. The aggregate is keyed by (symbol, date) and combines
    map-side, so copies are reduced before the shuffle and even a symbol whose
    copies fill a large share of the table spreads over its days. Jobs that
    window per symbol shuffle the de-duplicated bars by symbol afterwards; a
    symbol then holds at most one bar per day.
    """
    typed = typed_history_rows(stored).where(F.col("date").isNotNull())
    rank = F.struct("close", "high", "low", "open", "volume")
    bar = F.struct("open", "high", "low", "close", "volume")
    return (
        typed.groupBy("symbol", "date")
        .agg(F.max_by(bar, rank).alias("bar"))
        .select("symbol", "date", "bar.*")
        .select(*BAR_COLUMNS)
    )


def invalid_history_rows(stored: DataFrame) -> DataFrame:
    """Stored rows the loaders drop, each with the reason, repeats kept.

    ``bad_date`` when the date text is unreadable, otherwise ``missing_price``
    when any of open, high, low or close is null or NaN. A null volume alone is
    not a reason.
    """
    typed = typed_history_rows(stored)
    missing_price = F.lit(False)
    for c in PRICE_COLUMNS:
        missing_price = missing_price | F.col(c).isNull()
    reason = F.when(F.col("date").isNull(), F.lit("bad_date")).when(missing_price, F.lit("missing_price"))
    return typed.select("symbol", "trade_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def complete_bars(bars: DataFrame) -> DataFrame:
    """Bars with all four prices present, as the indicators require."""
    cond = F.lit(True)
    for c in PRICE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return bars.where(cond)


def date_range_filter(bars: DataFrame, start: str, end: str) -> DataFrame:
    """Bars with ``start <= date <= end``, both ends included."""
    return bars.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def stored_rows_in_range(stored: DataFrame, start: str, end: str) -> DataFrame:
    """Stored rows whose date text may name a day in ``[start, end]``.

    A readable date text starts with its ``YYYY-MM-DD`` day, and such text
    sorts like the day it names, so every row whose day lies in the range has
    ``start <= trade_date < day after end`` as text. This plain comparison on
    the stored column reaches the Parquet scan, where row-group statistics
    skip data outside the range; the exact test on the parsed day still
    follows.
    """
    after_end = (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()
    return stored.where((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(after_end)))
