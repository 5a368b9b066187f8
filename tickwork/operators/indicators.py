"""Technical indicators per symbol, counted in rows, not calendar days.

All windows partition by ``symbol`` and order by ``date``; a per-symbol series
is bounded by the number of sessions, so every window task stays small however
many symbols there are. Stacked windows share one exchange on ``symbol``.

Definitions (row ``t`` = 1-based position in the symbol's date order):

* returns = close_t / close_(t-1) - 1; log_returns = ln(close_t / close_(t-1));
  null at t = 1 or on a zero divisor (never infinite).
* ma_n = mean of the last n closes, null until all n rows exist.
* ema_s = adjusted exponential mean, weights (1 - 2/(s+1))^(t-i), from t = 1.
* rsi_14: Wilder-smoothed gains and losses (a = 1/14) from zero; 100 when the
  loss average is 0; null for t < 14.
* macd = EMA12 - EMA26 (recursive, seeded at close_1), from t = 26; signal is a
  recursive 9-row EMA seeded with macd_26, from t = 34; diff = macd - signal.
* atr_14: 0 for t < 14, mean true range at t = 14, then Wilder smoothing.
* rolling_std_14: sample deviation; Bollinger bands use the population
  deviation over 20 rows at two deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwork.functions.dates import calendar_columns
from tickwork.functions.recurrence import Recurrence, add_recurrences

KEYS = ["symbol"]
ORDER = "date"
ROW = "_t"
PREV_CLOSE = "_prev_close"
# Bars that one task sorts by symbol and day.
TASK_ROWS = 100_000


def series_window() -> Window:
    return Window.partitionBy(*KEYS).orderBy(ORDER)


def trailing(n: int) -> Window:
    return series_window().rowsBetween(-(n - 1), 0)


def full_window(agg: Column, n: int) -> Column:
    """``agg`` over the last n rows, only once n rows exist (never a partial frame)."""
    return F.when(F.col(ROW) >= n, agg.over(trailing(n)))


def clustered_by_symbol(bars: DataFrame, rows: int = 0) -> DataFrame:
    """Bars hash-partitioned by symbol into a fixed number of partitions.

    Every indicator window needs a symbol's rows together, and they reuse this
    partitioning, so it is the feature plan's only exchange on symbol. The
    window stage costs far more CPU than its bytes suggest, so the count is
    fixed (at least the session's shuffle partitions and two per core) rather
    than left to adaptive coalescing, which would pack a small table into a
    few tasks. ``rows`` is about how many bars there are: with more of them there are
    more partitions, so that a task sorts about ``TASK_ROWS`` bars however large the table.
    """
    spark = bars.sparkSession
    count = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism, rows // TASK_ROWS
    )
    return bars.repartition(count, *KEYS)


def with_row_index(bars: DataFrame) -> DataFrame:
    """Add the 1-based row position and the previous close within each symbol."""
    w = series_window()
    return bars.select(
        "*",
        F.row_number().over(w).alias(ROW),
        F.lag("close", 1).over(w).alias(PREV_CLOSE),
    )


def simple_return(close: Column, prev: Column) -> Column:
    return F.try_divide(close, prev) - F.lit(1.0)


def log_return(close: Column, prev: Column) -> Column:
    # Spark's ln gives null for 0, so a zero close never yields -infinity.
    return F.ln(F.try_divide(close, prev))


def true_range() -> Column:
    # greatest() skips nulls, so the first row falls back to high - low.
    high, low, prev = F.col("high"), F.col("low"), F.col(PREV_CLOSE)
    return F.greatest(high - low, F.abs(high - prev), F.abs(low - prev))


def add_indicators(
    bars: DataFrame,
    rsi_window: int = 14,
    macd_fast: int = 12,
    macd_slow: int = 26,
    macd_signal: int = 9,
    ma_windows: tuple[int, int, int] = (10, 20, 50),
    ema_spans: tuple[int, int] = (10, 20),
    std_window: int = 14,
    atr_window: int = 14,
    bb_window: int = 20,
    bb_devs: float = 2.0,
    lags: tuple[int, ...] = (1, 2, 3),
    rows: int = 0,
) -> DataFrame:
    """Add all 32 feature columns to bars with non-null prices; ``rows`` as in :func:`clustered_by_symbol`.

    Columns nobody selects are pruned by Catalyst, so single-indicator queries
    project this plan rather than restating it.
    """
    w = series_window()
    t = F.col(ROW)
    close, prev = F.col("close"), F.col(PREV_CLOSE)
    staged = with_row_index(clustered_by_symbol(bars, rows))

    ret = simple_return(close, prev)
    ma_short, ma_mid, ma_long = ma_windows
    first = [
        ret.alias("returns"),
        log_return(close, prev).alias("log_returns"),
        full_window(F.avg(close), ma_short).alias(f"ma_{ma_short}"),
        full_window(F.avg(close), ma_mid).alias(f"ma_{ma_mid}"),
        full_window(F.avg(close), ma_long).alias(f"ma_{ma_long}"),
        full_window(F.stddev_samp(close), std_window).alias(f"rolling_std_{std_window}"),
        full_window(F.avg(close), bb_window).alias("_bb_mean"),
        full_window(F.stddev_pop(close), bb_window).alias("_bb_dev"),
        true_range().alias("_tr"),
        full_window(F.avg(true_range()), atr_window).alias("_atr_seed"),
        (close - F.coalesce(prev, close)).alias("_delta"),
    ]
    for k in lags:
        first += [
            F.lag(close, k).over(w).alias(f"close_lag_{k}"),
            F.lag(ret, k).over(w).alias(f"return_lag_{k}"),
            F.lag(F.col("volume"), k).over(w).cast("bigint").alias(f"volume_lag_{k}"),
        ]
    staged = staged.select("*", *first)

    def smoothing(span: int) -> float:
        return 2.0 / (span + 1)

    a_rsi = 1.0 / rsi_window
    a_atr = 1.0 / atr_window
    a_fast, a_slow = smoothing(macd_fast), smoothing(macd_slow)
    delta = F.col("_delta")
    recs = [
        Recurrence(f"_ema_num_{s}", 1.0 - smoothing(s), close) for s in ema_spans
    ] + [
        Recurrence("_e_fast", 1.0 - a_fast, F.when(t == 1, close).otherwise(a_fast * close)),
        Recurrence("_e_slow", 1.0 - a_slow, F.when(t == 1, close).otherwise(a_slow * close)),
        Recurrence("_gain", 1.0 - a_rsi, a_rsi * F.greatest(delta, F.lit(0.0))),
        Recurrence("_loss", 1.0 - a_rsi, a_rsi * F.greatest(-delta, F.lit(0.0))),
        Recurrence(
            "_atr",
            1.0 - a_atr,
            F.when(t < atr_window, F.lit(0.0))
            .when(t == atr_window, F.col("_atr_seed"))
            .otherwise(a_atr * F.col("_tr")),
        ),
    ]
    staged = add_recurrences(staged, recs, KEYS, ORDER, ROW)

    gain, loss = F.col("_gain"), F.col("_loss")
    rsi = F.when(
        t >= rsi_window,
        F.when(loss == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss)),
    )
    ema_cols = []
    for s in ema_spans:
        r = 1.0 - smoothing(s)
        # Adjusted EMA: divide by the running weight sum, (1 - r^t) / (1 - r).
        weight = (F.lit(1.0) - F.pow(F.lit(r), t)) / F.lit(1.0 - r)
        ema_cols.append((F.col(f"_ema_num_{s}") / weight).alias(f"ema_{s}"))
    macd = F.when(t >= macd_slow, F.col("_e_fast") - F.col("_e_slow"))
    staged = staged.select(
        "*",
        rsi.alias(f"rsi_{rsi_window}"),
        macd.alias("macd"),
        *ema_cols,
        F.col("_atr").alias(f"atr_{atr_window}"),
    )

    a_sig = smoothing(macd_signal)
    signal_start = macd_slow + macd_signal - 1
    staged = add_recurrences(
        staged,
        [
            Recurrence(
                "_signal",
                1.0 - a_sig,
                F.when(t < macd_slow, F.lit(0.0))
                .when(t == macd_slow, F.col("macd"))
                .otherwise(a_sig * F.col("macd")),
            )
        ],
        KEYS,
        ORDER,
        ROW,
    )
    signal = F.when(t >= signal_start, F.col("_signal"))
    mean, dev = F.col("_bb_mean"), F.col("_bb_dev")
    upper = mean + F.lit(bb_devs) * dev
    lower = mean - F.lit(bb_devs) * dev
    return staged.select(
        "*",
        signal.alias("macd_signal"),
        (F.col("macd") - signal).alias("macd_diff"),
        F.try_divide(close, F.col(f"ma_{ma_mid}")).alias("price_ma_ratio"),
        upper.alias("bb_upper"),
        lower.alias("bb_lower"),
        (upper - lower).alias("bb_width"),
        *calendar_columns(F.col("date")),
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any null (or NaN) value; infinities would be kept."""
    return df.na.drop(how="any")
