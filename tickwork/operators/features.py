"""The feature table: bars with all 32 derived columns, complete rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwork.operators.indicators import add_indicators, drop_incomplete
from tickwork.schema import FEATURE_TABLE_COLUMNS
from tickwork.sources.history import complete_bars, date_range_filter

# The date range the feature jobs use unless told otherwise (both ends included).
FEATURE_START = "2001-01-01"
FEATURE_END = "2025-06-30"


def feature_table(bars: DataFrame, start: str = FEATURE_START, end: str = FEATURE_END, rows: int = 0) -> DataFrame:
    """Complete feature rows of ``bars`` inside ``[start, end]``.

    Bars lacking a price are dropped and the date filter runs before any
    indicator, so warm-up periods and smoother seeds start inside the range.
    All windows share one exchange on ``symbol``; a symbol's series is bounded
    by its sessions. ``rows`` is about how many bars there are, so that each
    window task stays small.
    """
    ranged = date_range_filter(complete_bars(bars), start, end)
    return drop_incomplete(add_indicators(ranged, rows=rows).select(*FEATURE_TABLE_COLUMNS))


def latest_row_per_symbol(df: DataFrame, order_col: str = "date") -> DataFrame:
    """The row with the greatest ``order_col`` of each symbol, columns unchanged.

    A ``max_by`` aggregate combines map-side, so only one candidate per symbol
    and partition crosses the shuffle.
    """
    cols = [c for c in df.columns if c != "symbol"]
    return (
        df.groupBy("symbol")
        .agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row"))
        .select("symbol", "_row.*")
    )


def extend_feature_table(
    existing: DataFrame, bars: DataFrame, start: str = FEATURE_START, end: str = FEATURE_END, rows: int = 0
) -> DataFrame:
    """Feature rows dated after each symbol's last row in ``existing``.

    Symbols absent from ``existing`` get all their rows. Only symbols with
    bars after their last feature row are recomputed, over their whole
    history (the smoothers start at the first bar), so the new rows equal a
    full recompute and earlier rows are never touched. ``rows`` as in :func:`feature_table`.
    """
    last = existing.groupBy("symbol").agg(F.max("date").alias("_last"))
    floor = F.date_sub(F.lit(start).cast("date"), 1)
    cutoff = F.coalesce(F.col("_last"), floor)
    pending = (
        bars.join(last, "symbol", "left")
        .where(F.col("date") > cutoff)
        .select("symbol")
        .distinct()
    )
    touched = bars.join(pending, "symbol", "left_semi")
    features = feature_table(touched, start, end, rows).join(last, "symbol", "left")
    return features.where(F.col("date") > cutoff).select(*FEATURE_TABLE_COLUMNS)
