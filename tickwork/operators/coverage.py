"""Bar-store coverage against the exchange calendar: gaps, staleness, quality.

Everything is counted with a *day index*: for every calendar day of the
session range, ``floor_ord`` = number of sessions on or before it and whether
it is itself a session. The index has one row per calendar day (about 9,900
for 27 years), independent of data volume, so it is broadcast. Then

* sessions in ``(a, b]`` = ``floor_ord(b) - floor_ord(a)``;
* the first session on or after ``d`` has ordinal ``floor_ord(d)`` if ``d``
  is a session, else ``floor_ord(d) + 1``;

and gaps are found from consecutive session ordinals of each symbol's bars,
so no (symbol x session) grid is ever materialised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwork.operators.sessions import HOLIDAY, calendar_days, exception_days, trading_sessions
from tickwork.schema import PRICE_COLUMNS


def day_index(exceptions: DataFrame, start: str, end: str) -> DataFrame:
    """(date, is_session, floor_ord) for every calendar day in [start, end].

    The running count is a window over the whole calendar; it is small by
    construction (one row per day), so one task handles it.
    """
    spark = exceptions.sparkSession
    sessions = trading_sessions(exceptions, start, end).select("date", F.lit(True).alias("is_session"))
    days = calendar_days(spark, start, end).join(F.broadcast(sessions), "date", "left")
    is_session = F.coalesce(F.col("is_session"), F.lit(False))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "date",
        is_session.alias("is_session"),
        F.sum(is_session.cast("long")).over(running).alias("floor_ord"),
    )


def _with_ordinals(rows: DataFrame, index: DataFrame, start: str, end: str, date_col: str, prefix: str) -> DataFrame:
    """Attach ``<prefix>floor`` and ``<prefix>is_session`` for ``date_col``.

    Each row joins the index on its day clamped into ``[start, end]``, so a day
    after the range meets the last index row (all sessions on or before it)
    and a day before the range is given no session on or before it.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    day = F.col(date_col)
    key = f"{prefix}key"
    renamed = index.select(
        F.col("date").alias(key),
        F.col("is_session").alias(f"{prefix}idx_session"),
        F.col("floor_ord").alias(f"{prefix}idx_floor"),
    )
    clamped = rows.withColumn(key, F.least(F.greatest(day, F.lit(first)), F.lit(last)))
    joined = clamped.join(F.broadcast(renamed), key, "left")
    inside = (day >= F.lit(first)) & (day <= F.lit(last))
    floor = F.when(day < F.lit(first), F.lit(0)).otherwise(F.coalesce(F.col(f"{prefix}idx_floor"), F.lit(0)))
    is_session = F.when(inside, F.coalesce(F.col(f"{prefix}idx_session"), F.lit(False))).otherwise(F.lit(False))
    return joined.select(
        *rows.columns,
        floor.alias(f"{prefix}floor"),
        is_session.alias(f"{prefix}is_session"),
    )


def bar_gaps(bars: DataFrame, exceptions: DataFrame, start: str, end: str) -> DataFrame:
    """Sessions inside each symbol's stored span that have no bar: (symbol, date).

    The span runs from the symbol's least to greatest bar date; early closes
    are sessions; bars on non-session days neither fill nor create gaps.
    Sentinel ordinals just outside the span turn leading and trailing gaps
    into ordinary gaps between consecutive ordinals.
    """
    index = day_index(exceptions, start, end)
    days = bars.select("symbol", "date").distinct()
    with_ord = _with_ordinals(days, index, start, end, "date", "_")
    spans = with_ord.groupBy("symbol").agg(
        F.min_by(F.struct(F.col("_floor"), F.col("_is_session")), F.col("date")).alias("_first"),
        F.max("_floor").alias("_hi"),
    )
    lo = F.col("_first._floor") + F.when(F.col("_first._is_session"), F.lit(0)).otherwise(F.lit(1))
    sentinels = spans.select(
        "symbol", F.explode(F.array(lo - 1, F.col("_hi") + 1)).alias("ord")
    )
    present = with_ord.where(F.col("_is_session")).select("symbol", F.col("_floor").alias("ord"))
    marks = present.unionByName(sentinels)
    w = Window.partitionBy("symbol").orderBy("ord")
    steps = marks.select("symbol", "ord", F.lag("ord").over(w).alias("_prev")).where(
        F.col("ord") - F.col("_prev") > 1
    )
    missing = steps.select("symbol", F.explode(F.sequence(F.col("_prev") + 1, F.col("ord") - 1)).alias("ord"))
    sessions = index.where(F.col("is_session")).select(F.col("floor_ord").alias("ord"), "date")
    return missing.join(F.broadcast(sessions), "ord").select("symbol", "date")


def stale_symbols(bars: DataFrame, exceptions: DataFrame, as_of: str, limit: int, start: str, end: str) -> DataFrame:
    """Symbols whose last bar is more than ``limit`` sessions before ``as_of``."""
    index = day_index(exceptions, start, end)
    last = bars.groupBy("symbol").agg(F.max("date").alias("last_date"))
    with_ord = _with_ordinals(last, index, start, end, "last_date", "_")
    with_ref = with_ord.withColumn("_as_of", F.lit(dt.date.fromisoformat(as_of)))
    both = _with_ordinals(with_ref, index, start, end, "_as_of", "_a")
    behind = F.greatest(F.col("_afloor") - F.col("_floor"), F.lit(0)).cast("bigint")
    return both.select("symbol", "last_date", behind.alias("sessions_behind")).where(
        F.col("sessions_behind") > limit
    )


def symbol_coverage(bars: DataFrame, exceptions: DataFrame, start: str, end: str) -> DataFrame:
    """Per-symbol span, bar count, missing sessions, off-calendar bars and bars lacking a price.

    ``missing_sessions`` equals the symbol's number of :func:`bar_gaps` rows:
    sessions in the span minus bars on sessions.
    """
    index = day_index(exceptions, start, end)
    holidays = exception_days(exceptions).where(F.col("kind") == HOLIDAY).select("date").distinct()
    flagged = bars.join(F.broadcast(holidays.withColumn("_holiday", F.lit(True))), "date", "left")
    with_ord = _with_ordinals(flagged, index, start, end, "date", "_")
    null_price = F.lit(False)
    for c in PRICE_COLUMNS:
        null_price = null_price | F.col(c).isNull()
    off = (F.weekday("date") >= 5) | F.coalesce(F.col("_holiday"), F.lit(False))
    per_symbol = with_ord.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("_is_session")).alias("_session_bars"),
        F.count_if(off).alias("off_session_bars"),
        F.count_if(null_price).alias("null_price_bars"),
        F.min_by(F.struct(F.col("_floor"), F.col("_is_session")), F.col("date")).alias("_first"),
        F.max_by(F.col("_floor"), F.col("date")).alias("_hi"),
    )
    lo = F.col("_first._floor") + F.when(F.col("_first._is_session"), F.lit(0)).otherwise(F.lit(1))
    in_span = F.greatest(F.col("_hi") - lo + 1, F.lit(0))
    return per_symbol.select(
        "symbol",
        "first_date",
        "last_date",
        "bars",
        (in_span - F.col("_session_bars")).cast("bigint").alias("missing_sessions"),
        "off_session_bars",
        "null_price_bars",
    )
