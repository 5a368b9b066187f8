"""Bar jobs against their reference SQL at sf0.01 and on the odd tables."""

import pytest

from oracle import compare, duck
from tickwork.plans import bars, bars_sql

CASES = [
    ("history_load", ["symbol", "date"]),
    ("invalid_history_rows", None),
    ("date_range_filter", ["symbol", "date"]),
    ("latest_bar_per_symbol", ["symbol"]),
    ("calendar_features", ["symbol", "date"]),
    ("daily_returns", ["symbol", "date"]),
    ("rsi_14", ["symbol", "date"]),
    ("macd", ["symbol", "date"]),
    ("moving_averages", ["symbol", "date"]),
    ("ema", ["symbol", "date"]),
    ("rolling_volatility", ["symbol", "date"]),
    ("atr_14", ["symbol", "date"]),
    ("bollinger_bands", ["symbol", "date"]),
    ("lag_features", ["symbol", "date"]),
    ("feature_table", ["symbol", "date"]),
    ("latest_features_per_symbol", ["symbol"]),
    ("return_rank_by_date", ["date", "symbol"]),
    ("rsi_extremes", ["symbol", "date"]),
    ("ma_crossovers", ["symbol", "date"]),
    ("bollinger_breakouts", ["symbol", "date"]),
    ("month_end_closes", ["symbol", "month"]),
    ("trading_sessions", ["date"]),
    ("bar_gaps", ["symbol", "date"]),
    ("stale_symbols", ["symbol"]),
    ("symbol_coverage", ["symbol"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,keys", CASES)
def test_bar_job_matches_sql(spark, data_root, folder, name, keys):
    import os

    tables = os.path.join(data_root, folder)
    sql = getattr(bars_sql, f"{name.upper()}_SQL")
    compare(getattr(bars, name)(spark, tables), duck(tables), sql, keys)
