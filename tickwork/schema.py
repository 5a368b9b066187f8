"""Column names and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]

BAR_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
    ]
)

# Schema of the stored history as it comes off the bar CSV files.
STORED_BAR_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trade_date", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
    ]
)

# The 32 derived feature columns, in output order.
FEATURE_COLUMNS = [
    "returns", "log_returns", "rsi_14", "macd", "macd_signal", "macd_diff",
    "ma_10", "ma_50", "ema_10", "ema_20", "ma_20", "price_ma_ratio",
    "rolling_std_14", "atr_14", "bb_upper", "bb_lower", "bb_width",
    "close_lag_1", "return_lag_1", "volume_lag_1",
    "close_lag_2", "return_lag_2", "volume_lag_2",
    "close_lag_3", "return_lag_3", "volume_lag_3",
    "day_of_week", "week_of_year", "month", "quarter", "is_month_end", "is_quarter_end",
]

FEATURE_TABLE_COLUMNS = BAR_COLUMNS + FEATURE_COLUMNS

CALENDAR_COLUMNS = FEATURE_COLUMNS[-6:]

# The 36 model predictors: every feature-table column except symbol, date and
# close, in this order; a saved forest's featureIndex counts from 0 here.
PREDICTORS = [
    "open", "high", "low", "volume", "returns", "log_returns", "rsi_14", "macd",
    "macd_signal", "macd_diff", "ma_10", "ma_50", "ema_10", "ema_20", "ma_20",
    "price_ma_ratio", "rolling_std_14", "atr_14", "bb_upper", "bb_lower", "bb_width",
    "close_lag_1", "return_lag_1", "volume_lag_1", "close_lag_2", "return_lag_2",
    "volume_lag_2", "close_lag_3", "return_lag_3", "volume_lag_3", "day_of_week",
    "week_of_year", "month", "quarter", "is_month_end", "is_quarter_end",
]

TARGET = "close"
