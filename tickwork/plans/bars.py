"""Jobs over the stored bar history: loading, indicators, screens and coverage.

Every job takes ``(spark, tables_dir)`` and reads ``stored_bars`` (and, where
the calendar matters, ``session_exceptions``) from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tickwork.operators import coverage, screens
from tickwork.operators.features import FEATURE_END, FEATURE_START, feature_table as build_features, latest_row_per_symbol
from tickwork.operators.indicators import add_indicators
from tickwork.operators.sessions import trading_sessions as build_sessions
from tickwork.schema import BAR_COLUMNS, STORED_BAR_SCHEMA
from tickwork.session import compiled_methods
from tickwork.sources import history
from tickwork.sources.store import published, run_folder, table_path, write_table
from tickwork.sources.tables import read_table

# Session calendar span and the day the store is judged against.
SESSION_START = "2000-01-03"
SESSION_END = "2027-01-08"
# Feature rows for live screens run up to the last calendar day.
SCREEN_END = "2027-01-08"


def stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history rows as they were landed, dates as text; none before there is such a table."""
    try:
        return read_table(spark, tables_dir, "stored_bars", STORED_BAR_SCHEMA)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], STORED_BAR_SCHEMA)


def loaded_bars(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Typed bars, one per (symbol, date).

    They come from the bar store published at ``store`` if a refresh has left
    one there, and from the stored history otherwise.
    """
    bars = published(spark, store) if store else None
    return history.load_history(stored_history(spark, tables_dir)) if bars is None else bars


def loaded_bars_in_range(spark: SparkSession, tables_dir: str, start: str, end: str) -> DataFrame:
    """Loaded bars dated in ``[start, end]``, with the range also pushed to the scan as text."""
    stored = history.stored_rows_in_range(stored_history(spark, tables_dir), start, end)
    return history.date_range_filter(history.load_history(stored), start, end)


def history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_bars(spark, tables_dir)


def invalid_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows that the load drops to a quarantine table and return it."""
    rejected = history.invalid_history_rows(stored_history(spark, tables_dir))
    return write_table(rejected, table_path(run_folder(rejected, "invalid_history_rows"), "quarantine"))


def date_range_filter(spark: SparkSession, tables_dir: str, start: str = "2001-01-01", end: str = "2025-06-30") -> DataFrame:
    return loaded_bars_in_range(spark, tables_dir, start, end)


def latest_bar_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_row_per_symbol(loaded_bars(spark, tables_dir))


def indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All derived columns over complete bars, no date filter; callers project."""
    return add_indicators(history.complete_bars(loaded_bars(spark, tables_dir)))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators(spark, tables_dir).select("symbol", "date", "returns", "log_returns")


def rsi_14(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators(spark, tables_dir).select("symbol", "date", "rsi_14")


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators(spark, tables_dir).select("symbol", "date", "macd", "macd_signal", "macd_diff")


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators(spark, tables_dir).select("symbol", "date", "ma_10", "ma_20", "ma_50", "price_ma_ratio")


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators(spark, tables_dir).select("symbol", "date", "ema_10", "ema_20")


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators(spark, tables_dir).select("symbol", "date", "rolling_std_14")


def atr_14(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators(spark, tables_dir).select("symbol", "date", "atr_14")


def bollinger_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators(spark, tables_dir).select("symbol", "date", "bb_upper", "bb_lower", "bb_width")


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = []
    for k in (1, 2, 3):
        cols += [f"close_lag_{k}", f"return_lag_{k}", f"volume_lag_{k}"]
    return indicators(spark, tables_dir).select("symbol", "date", *cols)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from tickwork.functions.dates import calendar_columns

    return loaded_bars(spark, tables_dir).select("symbol", "date", *calendar_columns(F.col("date")))


def feature_rows(
    spark: SparkSession, tables_dir: str, start: str = FEATURE_START, end: str = FEATURE_END, store: str | None = None
) -> DataFrame:
    """The rows of the feature table, not yet computed; ``store`` as in :func:`loaded_bars`."""
    if store:
        bars = loaded_bars(spark, tables_dir, store)
        return build_features(bars, start, end, bars.count())
    rows = stored_history(spark, tables_dir).count()
    return build_features(loaded_bars_in_range(spark, tables_dir, start, end), start, end, rows)


def feature_table(
    spark: SparkSession, tables_dir: str, start: str = FEATURE_START, end: str = FEATURE_END, store: str | None = None
) -> DataFrame:
    """Write the feature table and return it, so that readers never compute a feature twice."""
    features = feature_rows(spark, tables_dir, start, end, store)
    with compiled_methods(spark):
        return write_table(features, table_path(run_folder(features, "feature_table"), "features"))


def latest_features_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = build_features(loaded_bars_in_range(spark, tables_dir, FEATURE_START, SCREEN_END), FEATURE_START, SCREEN_END)
    return latest_row_per_symbol(features)


def return_rank_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.return_rank_by_date(daily_returns(spark, tables_dir))


def rsi_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.rsi_extremes(rsi_14(spark, tables_dir))


def ma_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.ma_crossovers(moving_averages(spark, tables_dir))


def bollinger_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    bands = indicators(spark, tables_dir).select("symbol", "date", "close", "bb_upper", "bb_lower")
    return screens.bollinger_breakouts(bands)


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.market_beta(daily_returns(spark, tables_dir))


def signal_forward_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.signal_forward_returns(indicators(spark, tables_dir))


def month_end_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.month_end_closes(loaded_bars(spark, tables_dir))


def return_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.return_quantiles_approx(daily_returns(spark, tables_dir))


def trading_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_sessions(read_table(spark, tables_dir, "session_exceptions"), SESSION_START, SESSION_END)


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    exceptions = read_table(spark, tables_dir, "session_exceptions")
    return coverage.bar_gaps(loaded_bars(spark, tables_dir), exceptions, SESSION_START, SESSION_END)


def stale_symbols(spark: SparkSession, tables_dir: str, as_of: str = "2027-01-08", limit: int = 5) -> DataFrame:
    exceptions = read_table(spark, tables_dir, "session_exceptions")
    return coverage.stale_symbols(loaded_bars(spark, tables_dir), exceptions, as_of, limit, SESSION_START, SESSION_END)


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    exceptions = read_table(spark, tables_dir, "session_exceptions")
    return coverage.symbol_coverage(loaded_bars(spark, tables_dir), exceptions, SESSION_START, SESSION_END)


def bar_csv_export(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Export the loaded store as per-symbol CSV folders and return the lines written.

    With a ``location``, the export replaces the one last made there.
    """
    from tickwork.sources.bar_csv import exported_lines, replace_symbol_csv

    bars = loaded_bars(spark, tables_dir).select(*BAR_COLUMNS)
    return exported_lines(spark, replace_symbol_csv(bars, location or run_folder(bars, "bar_csv_export")))


def feature_csv_export(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Export the feature table as per-symbol CSV and return the lines written.

    Each symbol gets one file with a ``Date``-first header (bar fields
    capitalised, features under their own names) and ascending dates, the
    layout downstream model code reads. With a ``location``, the export
    replaces the one last made there. The rows go straight into the files from
    the tasks that compute them, which hold whole symbols.
    """
    from tickwork.sources.bar_csv import csv_lines, replace_symbol_csv

    features = feature_rows(spark, tables_dir)
    path = replace_symbol_csv(features, location or run_folder(features, "feature_csv_export"), clustered=True)
    return csv_lines(spark, path, features.schema)
