"""Screens over indicator columns: cross-sectional ranks, signals and resampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative size below which a difference of two price-scale averages is taken
# as zero: window sums in different orders differ by a few units in the last
# place, and a sign test on such noise would report crossings that do not exist.
TIE_TOLERANCE = 1e-12


def snapped_difference(a: Column, b: Column) -> Column:
    """``a - b``, or exactly 0 when the two agree to ``TIE_TOLERANCE`` relative."""
    diff = a - b
    scale = F.greatest(F.abs(a), F.abs(b))
    return F.when(F.abs(diff) <= F.lit(TIE_TOLERANCE) * scale, F.lit(0.0)).otherwise(diff)


def rsi_zone(rsi: Column, low: float = 30.0, high: float = 70.0) -> Column:
    return F.when(rsi < low, F.lit("oversold")).when(rsi > high, F.lit("overbought"))


def crossing(previous: Column, gap: Column) -> Column:
    return F.when((previous <= 0) & (gap > 0), F.lit("up")).when((previous >= 0) & (gap < 0), F.lit("down"))


def band_side(close: Column, upper: Column, lower: Column) -> Column:
    return F.when(snapped_difference(close, upper) > 0, F.lit("above")).when(
        snapped_difference(close, lower) < 0, F.lit("below")
    )


def return_rank_by_date(returns: DataFrame) -> DataFrame:
    """Rank symbols by daily return on each date (descending, ties by symbol).

    Partitioned by date: a date holds at most one row per listed symbol, so no
    window task grows with history length.
    """
    rows = returns.where(F.col("returns").isNotNull())
    by_date = Window.partitionBy("date")
    ordered = by_date.orderBy(F.col("returns").desc(), F.col("symbol").asc())
    return rows.select(
        "date",
        "symbol",
        "returns",
        F.row_number().over(ordered).cast("int").alias("rank"),
        F.count(F.lit(1)).over(by_date).alias("symbols"),
    )


def rsi_extremes(rsi: DataFrame, low: float = 30.0, high: float = 70.0, column: str = "rsi_14") -> DataFrame:
    """Symbol-days with RSI strictly below ``low`` (oversold) or above ``high`` (overbought)."""
    zone = rsi_zone(F.col(column), low, high)
    return rsi.select("symbol", "date", column, zone.alias("zone")).where(F.col("zone").isNotNull())


def ma_crossovers(mas: DataFrame, fast: str = "ma_10", slow: str = "ma_50") -> DataFrame:
    """Days on which the fast average crosses the slow one.

    Only rows where both averages exist take part; each is compared with the
    previous such row of the symbol: ``up`` when the gap goes from <= 0 to > 0,
    ``down`` when it goes from >= 0 to < 0.
    """
    both = mas.where(F.col(fast).isNotNull() & F.col(slow).isNotNull())
    gap = snapped_difference(F.col(fast), F.col(slow))
    w = Window.partitionBy("symbol").orderBy("date")
    staged = both.select("symbol", "date", fast, slow, gap.alias("_gap"), F.lag(gap).over(w).alias("_prev"))
    direction = crossing(F.col("_prev"), F.col("_gap"))
    return (
        staged.select("symbol", "date", direction.alias("direction"), fast, slow)
        .where(F.col("direction").isNotNull())
    )


def bollinger_breakouts(bands: DataFrame) -> DataFrame:
    """Bars closing strictly above the upper band or below the lower band."""
    side = band_side(F.col("close"), F.col("bb_upper"), F.col("bb_lower"))
    return (
        bands.select("symbol", "date", "close", "bb_upper", "bb_lower", side.alias("side"))
        .where(F.col("side").isNotNull())
    )


def month_end_closes(bars: DataFrame) -> DataFrame:
    """Each symbol's last close of every month with bars, and the month-over-month return.

    One aggregate per (symbol, month) shrinks the data to at most 12 rows a
    year per symbol before the small per-symbol window.
    """
    monthly = (
        bars.where(F.col("close").isNotNull())
        .groupBy("symbol", F.trunc("date", "month").alias("month"))
        .agg(F.max_by(F.struct("date", "close"), F.col("date")).alias("_last"))
        .select("symbol", "month", "_last.date", "_last.close")
    )
    w = Window.partitionBy("symbol").orderBy("month")
    prev = F.lag("close").over(w)
    return monthly.select(
        "symbol", "month", "date", "close", (F.try_divide(F.col("close"), prev) - F.lit(1.0)).alias("month_return")
    )


QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def return_quantiles_approx(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-symbol count and approximate 1/5/50/95/99% quantiles of daily returns.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches map-side; with ``accuracy`` 10000 the rank error is at most
    n / 10000, inside a 1% bound.
    """
    rows = returns.where(F.col("returns").isNotNull())
    qs = F.percentile_approx("returns", list(QUANTILES), accuracy)
    names = ["p01", "p05", "p50", "p95", "p99"]
    return (
        rows.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select("symbol", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
    )


def market_beta(returns: DataFrame) -> DataFrame:
    """Each symbol's beta and correlation with the mean return of all symbols on the same days.

    Null where all market returns, or for the correlation the symbol's own, are
    equal up to rounding.
    """
    rows = returns.where(F.col("returns").isNotNull())
    market = rows.groupBy("date").agg(F.avg("returns").alias("market"))
    varies = lambda c: F.max(c) - F.min(c) > TIE_TOLERANCE * F.greatest(F.abs(F.max(c)), F.abs(F.min(c)))
    # Spark's own corr divides by zero, before a condition can prevent it, where one side never varies.
    correlation = F.try_divide(F.covar_pop("returns", "market"), F.stddev_pop("returns") * F.stddev_pop("market"))
    return (
        rows.join(market, "date")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.when(varies("market"), F.try_divide(F.covar_pop("returns", "market"), F.var_pop("market"))).alias("beta"),
            F.when(varies("market") & varies("returns"), correlation).alias("correlation"),
        )
    )


def forward_returns(rows: DataFrame) -> DataFrame:
    """The rows with the ``target_date`` of their symbol's next row and the ``actual_return`` until then; null on its last."""
    following = Window.partitionBy("symbol").orderBy("date")
    later = F.lead("close").over(following)
    return rows.withColumn("target_date", F.lead("date").over(following)).withColumn("actual_return", F.try_divide(later, F.col("close")) - 1)


#: Signals whose later returns are compared; ``any_day`` is what they are compared with.
SIGNALS = ["oversold", "overbought", "cross_up", "cross_down", "above_band", "below_band", "any_day"]


def signal_forward_returns(rows: DataFrame, horizons: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """Mean return and share of gains so many bars after each signal: one row per signal and horizon.

    ``rows`` are bars with their indicators. Signals are labels on a row, and
    later closes come from the same ordering by symbol, so nothing is joined.
    Bars too near the end, or with a close of 0, are no events.
    """
    by_day = Window.partitionBy("symbol").orderBy("date")
    later = [F.lead("close", h).over(by_day).alias(f"close_{h}") for h in horizons]
    gap = snapped_difference(F.col("ma_10"), F.col("ma_50"))
    staged = rows.select("symbol", "date", "close", "rsi_14", "bb_upper", "bb_lower", gap.alias("gap"), *later)
    previous = F.last("gap", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    signals = F.array(
        rsi_zone(F.col("rsi_14")),
        F.concat(F.lit("cross_"), crossing(F.col("previous"), F.col("gap"))),
        F.concat(band_side(F.col("close"), F.col("bb_upper"), F.col("bb_lower")), F.lit("_band")),
        F.lit("any_day"),
    )
    gains = F.array(*[
        F.struct(F.lit(h).alias("horizon"), (F.try_divide(f"close_{h}", "close") - 1).alias("gain")) for h in horizons
    ])
    events = staged.withColumn("previous", previous).select(F.explode(F.array_compact(signals)).alias("signal"), gains.alias("gains"))
    measured = (
        events.select("signal", F.inline("gains"))
        .groupBy("signal", "horizon")
        .agg(
            F.count("gain").alias("events"),
            F.avg("gain").alias("mean_return"),
            F.avg((F.col("gain") > 0).cast("double")).alias("hit_rate"),
        )
    )
    every = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, SIGNALS))).alias("signal"))
    every = every.select("signal", F.explode(F.array(*map(F.lit, horizons))).alias("horizon"))
    return every.join(measured, ["signal", "horizon"], "left").withColumn("events", F.coalesce("events", F.lit(0).cast("bigint")))
