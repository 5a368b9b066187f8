"""Replaying refreshes in order, all at once.

A refresh adds the days after a symbol's greatest stored date, through its run date, whose bars
had landed when it was requested. How far a run gets therefore depends on the runs before it, but
only through the greatest date they reached, and that is the greatest day that any of them
could see: a run either reaches it or finds it stored. So every run's reach is computed on its own, and a running
maximum tells which days it adds. The added ranges of a symbol never overlap, and one join finds their bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwork.operators.ranges import join_rows_in_windows
from tickwork.operators.refresh import EMPTY_HISTORY_DATE
from tickwork.operators.sessions import full_day_gate
from tickwork.schema import BAR_COLUMNS, PRICE_COLUMNS
from tickwork.sources.landed import delivery_order


def productive_runs(requests: DataFrame, exceptions: DataFrame, typed_landed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The gated requests that add bars, each with the days it adds as ``[fetch_start, fetch_end)``.

    Runs are ordered by requested_at and request_id and start from the ``stored`` bars, if any.
    A symbol's days are gathered in one array, which the calendar bounds; its requests are not gathered.
    """
    first = typed_landed.groupBy("symbol", "date").agg(F.min("landed_at").alias("landed_at"))
    days = first.groupBy("symbol").agg(F.collect_list(F.struct("date", "landed_at")).alias("days"))
    seen = F.filter("days", lambda day: (day.date <= F.col("as_of")) & (day.landed_at <= F.col("requested_at")))
    runs = full_day_gate(requests, exceptions, "requested_at").join(days, "symbol")
    runs = runs.select("symbol", "request_id", "requested_at", F.array_max(F.transform(seen, lambda day: day.date)).alias("reached"))

    earlier = Window.partitionBy("symbol").orderBy("requested_at", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.where("reached is not null").withColumn("before", F.max("reached").over(earlier))
    if stored is not None:
        last = stored.groupBy("symbol").agg(F.max("date").alias("last"))
        runs = runs.join(last, "symbol", "left").withColumn("before", F.greatest("before", "last")).drop("last")
    runs = runs.withColumn("before", F.coalesce("before", F.lit(EMPTY_HISTORY_DATE).cast("date")))
    return runs.where("reached > before").select(
        "symbol", "request_id", "requested_at", F.date_add("before", 1).alias("fetch_start"), F.date_add("reached", 1).alias("fetch_end")
    )


def replayed_bars(runs: DataFrame, typed_landed: DataFrame) -> DataFrame:
    """The bars that the runs add: of each day the newest delivery landed by then, with its ``request_id``."""
    rows = join_rows_in_windows(runs, typed_landed).where(F.col("landed_at") <= F.col("requested_at"))
    newest = F.max_by(F.struct(*PRICE_COLUMNS, "volume", "request_id"), delivery_order())
    return rows.groupBy("symbol", "date").agg(newest.alias("bar")).select("symbol", "date", "bar.*").select(*BAR_COLUMNS, "request_id")
