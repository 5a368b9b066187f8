"""Refreshing the bar store from landed deliveries and vendor snapshots.

Incremental refresh (newest delivery wins, only days after the stored maximum)
is gated on the exchange calendar; the snapshot refresh adds any day the store
lacks, the stored bar and then the earliest snapshot winning. Both are
expressed as joins and aggregates keyed by (symbol, date) or symbol, so they
run distributed; the only small sides are per-symbol windows, which are
range-joined by month so that a heavily delivered symbol spreads over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwork.operators.merge import merge_bars
from tickwork.operators.ranges import join_rows_in_windows
from tickwork.operators.sessions import full_day_gate, normalise_symbol
from tickwork.schema import BAR_COLUMNS, PRICE_COLUMNS
from tickwork.sources.landed import delivery_order, without_copies

# Last stored date assumed for a symbol with no usable history.
EMPTY_HISTORY_DATE = "2000-01-01"
DELIVERY_ORDER = ["landed_at", "batch_id", "seq"]


def normalised_requests(requests: DataFrame) -> DataFrame:
    """request_id, raw_symbol, symbol (trimmed, upper-cased), as_of."""
    return requests.select(
        "request_id",
        F.col("symbol").alias("raw_symbol"),
        normalise_symbol(F.col("symbol")).alias("symbol"),
        "as_of",
    )


def stored_last_date(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Per distinct requested symbol: the greatest stored date (default 2000-01-01) and has_history."""
    wanted = normalised_requests(requests).select("symbol").distinct()
    last = bars.groupBy("symbol").agg(F.max("date").alias("_last"))
    return wanted.join(last, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("_last"), F.lit(EMPTY_HISTORY_DATE).cast("date")).alias("last_date"),
        F.col("_last").isNotNull().alias("has_history"),
    )


def fetch_windows(requests: DataFrame, exceptions: DataFrame, bars: DataFrame) -> DataFrame:
    """Per gated request the range ``[last stored + 1 day, as_of + 1 day)``; current requests drop out."""
    gated = full_day_gate(requests, exceptions)
    last = stored_last_date(requests, bars).select("symbol", "last_date")
    return (
        gated.join(last, "symbol", "left")
        .select(
            "request_id",
            "symbol",
            "as_of",
            F.date_add(F.coalesce(F.col("last_date"), F.lit(EMPTY_HISTORY_DATE).cast("date")), 1).alias("fetch_start"),
            F.date_add(F.col("as_of"), 1).alias("fetch_end"),
        )
        .where(F.col("fetch_start") <= F.col("as_of"))
    )


def landed_range_scan(windows: DataFrame, typed_landed: DataFrame) -> DataFrame:
    """Each window paired with the landed rows of its symbol dated inside it.

    ``typed_landed`` may hold copies; they are removed after the windows have
    thinned the rows out.
    """
    wanted = without_copies(rows_to_fetch(windows, typed_landed))
    pairs = join_rows_in_windows(windows.select("request_id", "symbol", "fetch_start", "fetch_end"), wanted)
    return pairs.select(
        "request_id", "symbol", "date", "batch_id", "seq", "landed_at", *PRICE_COLUMNS, "volume"
    )


def symbol_windows(windows: DataFrame) -> DataFrame:
    """The union of a symbol's request windows.

    Every window of a symbol starts the day after the same stored maximum, so
    the union is one range up to the latest run date.
    """
    return windows.groupBy("symbol").agg(
        F.min("fetch_start").alias("fetch_start"), F.max("fetch_end").alias("fetch_end")
    )


def rows_to_fetch(windows: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows, each once, whose day lies in the union of their symbol's windows.

    There is one range per requested symbol. Read from a written table, the
    ranges are small enough to be broadcast unless symbols run to hundreds of
    thousands, so rows outside them are dropped before any shuffle.
    """
    ranges = symbol_windows(windows)
    inside = (F.col("date") >= F.col("fetch_start")) & (F.col("date") < F.col("fetch_end"))
    return rows.join(ranges, "symbol").where(inside).select(*rows.columns)


def newest_per_day(rows: DataFrame) -> DataFrame:
    """The newest row in delivery order for each (symbol, date); combines map-side."""
    value = F.struct(*PRICE_COLUMNS, "volume")
    return (
        rows.groupBy("symbol", "date")
        .agg(F.max_by(value, delivery_order()).alias("_v"))
        .select("symbol", "date", "_v.*")
    )


def incremental_additions(windows: DataFrame, typed_landed: DataFrame) -> DataFrame:
    """Bars an incremental refresh appends: the newest fetched row per new (symbol, date).

    ``windows`` are those of :func:`fetch_windows`. ``typed_landed`` may hold copies.
    """
    return newest_per_day(rows_to_fetch(windows, typed_landed)).select(*BAR_COLUMNS)


def refresh_incremental(bars: DataFrame, additions: DataFrame) -> DataFrame:
    """The whole store plus the additions.

    Additions are dated after their symbol's stored maximum, so a union is
    exact: the store is never shuffled or rewritten row by row.
    """
    return bars.select(*BAR_COLUMNS).unionByName(additions.select(*BAR_COLUMNS))


def changed_symbols(bars: DataFrame, additions: DataFrame) -> DataFrame:
    """Symbols an incremental refresh extends, with bar counts and the new date range."""
    before = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars_before"))
    new = additions.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_new"),
        F.min("date").alias("first_new_date"),
        F.max("date").alias("last_new_date"),
    )
    return new.join(before, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("bars_before"), F.lit(0)).cast("bigint").alias("bars_before"),
        (F.coalesce(F.col("bars_before"), F.lit(0)) + F.col("_new")).cast("bigint").alias("bars_after"),
        "first_new_date",
        "last_new_date",
    )


def fetched_days(windows: DataFrame, typed_landed: DataFrame) -> DataFrame:
    """``request_id`` and ``_days``, the number of days with a landed row in its window.

    All windows of a symbol start on the same day, so a request's number is a
    running count of the symbol's days up to ``as_of``. Requests are never
    paired with days.
    """
    nothing = F.lit(None).cast(windows.schema["request_id"].dataType).alias("request_id")
    days = rows_to_fetch(windows, typed_landed).select("symbol", "date").distinct()
    points = days.select("symbol", "date", nothing, F.lit(1).alias("_day")).unionByName(
        windows.select("symbol", F.col("as_of").alias("date"), "request_id", F.lit(0).alias("_day"))
    )
    so_far = Window.partitionBy("symbol").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = points.select("request_id", F.sum("_day").over(so_far).alias("_days"))
    return counted.where(F.col("request_id").isNotNull())


def request_outcomes(
    requests: DataFrame, exceptions: DataFrame, windows: DataFrame, typed_landed: DataFrame
) -> DataFrame:
    """What an incremental refresh did with each request: gated, current, fetched or empty."""
    req = normalised_requests(requests)
    gated = full_day_gate(requests, exceptions).select("request_id", F.lit(True).alias("_pass"))
    outcome = (
        F.when(F.col("_pass").isNull(), F.lit("gated"))
        .when(F.col("_window").isNull(), F.lit("current"))
        .when(F.coalesce(F.col("_days"), F.lit(0)) > 0, F.lit("fetched"))
        .otherwise(F.lit("empty"))
    )
    return (
        req.join(gated, "request_id", "left")
        .join(windows.select("request_id", F.lit(True).alias("_window")), "request_id", "left")
        .join(fetched_days(windows, typed_landed), "request_id", "left")
        .select(
            "request_id",
            "symbol",
            "as_of",
            outcome.alias("outcome"),
            F.coalesce(F.col("_days"), F.lit(0)).cast("bigint").alias("fetched_days"),
        )
    )


def unknown_symbol_requests(requests: DataFrame, bars: DataFrame, typed_landed: DataFrame) -> DataFrame:
    """Requests whose normalised symbol has neither a stored bar nor a landed row."""
    known = bars.select("symbol").unionByName(typed_landed.select("symbol")).distinct()
    return normalised_requests(requests).join(known, "symbol", "left_anti").select(
        "request_id", "raw_symbol", "symbol", "as_of"
    )


def _same_bar(a: str, b: str) -> F.Column:
    same = F.lit(True)
    for c in PRICE_COLUMNS + ["volume"]:
        same = same & F.col(f"{a}{c}").eqNullSafe(F.col(f"{b}{c}"))
    return same


def late_deliveries(typed_landed: DataFrame, bars: DataFrame, limit: int = 7) -> DataFrame:
    """Delivered rows landing more than ``limit`` days after their day; ``revised`` if they differ from the store.

    ``typed_landed`` may hold copies; only those of late rows are looked for.
    """
    days_late = F.datediff(F.to_date("landed_at"), F.col("date"))
    late = without_copies(typed_landed.select("*", days_late.alias("days_late")).where(F.col("days_late") > limit))
    stored = bars.select("symbol", "date", *[F.col(c).alias(f"s_{c}") for c in PRICE_COLUMNS + ["volume"]],
                         F.lit(True).alias("_stored"))
    joined = late.join(stored, ["symbol", "date"], "left")
    revised = F.coalesce(F.col("_stored"), F.lit(False)) & ~_same_bar("", "s_")
    return joined.select(
        "batch_id", "seq", "symbol", "date", "landed_at", F.col("days_late").cast("int").alias("days_late"),
        revised.alias("revised"),
    )


def snapshot_new_dates(bars: DataFrame, snapshot_bars: DataFrame) -> DataFrame:
    """Days a snapshot refresh adds: the earliest accepted response's bar for days with no stored bar."""
    order = F.struct("fetched_at", "response_id")
    earliest = (
        snapshot_bars.groupBy("symbol", "date")
        .agg(F.min_by(F.struct("response_id", *PRICE_COLUMNS, "volume"), order).alias("_v"))
        .select("symbol", "date", "_v.*")
    )
    missing = earliest.join(bars.select("symbol", "date"), ["symbol", "date"], "left_anti")
    last = bars.groupBy("symbol").agg(F.max("date").alias("_last"))
    return missing.join(last, "symbol", "left").select(
        "symbol", "date", "response_id", *PRICE_COLUMNS, "volume",
        F.coalesce(F.col("date") < F.col("_last"), F.lit(False)).alias("gap_fill"),
    )


def refresh_snapshot(bars: DataFrame, new_dates: DataFrame) -> DataFrame:
    """Store plus the snapshot's new days; stored bars never change."""
    return bars.select(*BAR_COLUMNS).unionByName(new_dates.select(*BAR_COLUMNS))


def refresh_from_frames(bars: DataFrame, flattened: DataFrame) -> DataFrame:
    """Store merged with flattened frames: the greatest download_id wins, replacing stored bars."""
    return merge_bars(bars, flattened, ["download_id"], "last").select(*BAR_COLUMNS)
