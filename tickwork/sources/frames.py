"""Multi-ticker vendor frames: one struct per price field, one member per ticker.

A frame row is ``(download_id, date, open struct<T1, T2, ...>, ...)``. The
tickers are read from the schema, not the data, and one ``inline`` of an
array of per-ticker structs turns each row into one row per ticker inside the
same task, with no shuffle. A flat frame, whose fields are plain numbers,
passes through as a single symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwork.functions.dates import nan_to_null
from tickwork.schema import PRICE_COLUMNS

FRAME_FIELDS = PRICE_COLUMNS + ["volume"]


def frame_tickers(frames: DataFrame) -> list[str]:
    """Ticker names shared by the struct-typed price fields (schema only, no job)."""
    field = frames.schema["open"].dataType
    if not isinstance(field, StructType):
        return []
    return [f.name for f in field.fields]


def vendor_frame_flatten(frames: DataFrame, flat_symbol: str | None = None) -> DataFrame:
    """Long bars ``(download_id, symbol, date, open, high, low, close, volume)``.

    ``date`` is the calendar day of the frame's ``date``; NaN prices become
    null; extra fields such as ``adj_close`` are dropped; a ticker whose five
    values are all null on a row gives no row.
    """
    tickers = frame_tickers(frames)
    day = F.to_date("date").alias("date")
    if tickers:
        per_ticker = [
            F.struct(
                F.lit(t).alias("symbol"),
                *[nan_to_null(F.col(c).getField(t).cast("double")).alias(c) for c in PRICE_COLUMNS],
                F.col("volume").getField(t).cast("bigint").alias("volume"),
            )
            for t in tickers
        ]
        long = frames.select("download_id", day, F.inline(F.array(*per_ticker)))
    else:
        if flat_symbol is None:
            raise ValueError("a flat frame needs the symbol it belongs to")
        long = frames.select(
            "download_id",
            day,
            F.lit(flat_symbol).alias("symbol"),
            *[nan_to_null(F.col(c).cast("double")).alias(c) for c in PRICE_COLUMNS],
            F.col("volume").cast("bigint").alias("volume"),
        )
    any_value = F.lit(False)
    for c in FRAME_FIELDS:
        any_value = any_value | F.col(c).isNotNull()
    return long.where(any_value).select("download_id", "symbol", "date", *FRAME_FIELDS)
