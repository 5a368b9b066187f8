"""Incremental feature maintenance and the nightly refresh-then-features run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwork.operators.features import FEATURE_END, FEATURE_START, extend_feature_table, feature_table
from tickwork.plans.bars import SCREEN_END
from tickwork.plans.refresh import run_incremental_refresh
from tickwork.schema import FEATURE_TABLE_COLUMNS
from tickwork.sources.store import table_path, write_table


def append_new_feature_rows(
    spark: SparkSession, table: str, bars: DataFrame, staging: str, start: str = FEATURE_START, end: str = FEATURE_END,
    rows: int = 0,
) -> DataFrame:
    """Append to the feature table at ``table`` the rows dated after its last row per symbol.

    The new rows are first written to ``staging`` so that the append does not
    re-read the table it is growing; the staged rows are returned. ``rows`` is about
    how many ``bars`` there are.
    """
    existing = spark.read.parquet(table)
    staged = write_table(extend_feature_table(existing, bars, start, end, rows), staging)
    staged.write.mode("append").parquet(table)
    return staged


def nightly_refresh_features(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Gated incremental refresh, then features of the symbols that gained bars.

    With a ``store`` location, every night continues from the bars that the last one published.
    When no symbol gained bars nothing is written and no feature work runs.
    """
    bars, added, run_dir = run_incremental_refresh(spark, tables_dir, store)
    if run_dir is None:
        return spark.createDataFrame([], feature_schema(bars))
    changed = added.select("symbol").distinct()
    features = feature_table(bars.join(changed, "symbol", "left_semi"), FEATURE_START, SCREEN_END, bars.count())
    return write_table(features.select(*FEATURE_TABLE_COLUMNS), table_path(run_dir, "features"))


def feature_schema(bars: DataFrame):
    return feature_table(bars.limit(0)).schema
