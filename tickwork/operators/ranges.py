"""Range joins of day windows against dated rows, binned by month.

Spark has no native range join. Each window ``[start, end)`` is expanded to the
calendar months it touches and joined to rows on (symbol, month), then the exact
range is applied. A symbol with many rows is spread over its months, so no task
receives a whole hot symbol, and each (window, row) pair meets once.

A window over decades becomes hundreds of rows, which Spark's size estimate does
not see. The join therefore asks for a merge of both sides: a broadcast would
gather every month of every window on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _month(day):
    return F.trunc(day, "month")


def join_rows_in_windows(
    windows: DataFrame, rows: DataFrame, start: str = "fetch_start", end: str = "fetch_end"
) -> DataFrame:
    """Pairs of a window and a row of the same symbol with start <= date < end.

    ``windows`` needs symbol, ``start`` and ``end`` (exclusive); ``rows`` needs
    symbol and date. Empty windows give no pairs.
    """
    binned = windows.where(F.col(start) < F.col(end)).withColumn(
        "_bin",
        F.explode(
            F.sequence(_month(F.col(start)), _month(F.date_sub(F.col(end), 1)), F.expr("interval 1 month"))
        ),
    )
    keyed = rows.withColumn("_bin", _month(F.col("date")))
    joined = binned.hint("merge").join(keyed, ["symbol", "_bin"], "inner")
    return joined.where((F.col("date") >= F.col(start)) & (F.col("date") < F.col(end))).drop("_bin")
