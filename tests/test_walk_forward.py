"""Forecasts out of sample: what each forest may see, and that later bars do not change it."""

import os

import pytest
from pyspark.sql import functions as F

from tickwork.plans import bars, selection
from tickwork.sources.store import write_table
from tickwork.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, sf001, tmp_path_factory):
    """The stored bars of a few symbols, once whole and once without those after 2013."""
    stored = read_table(spark, sf001, "stored_bars")
    first = stored.where("trade_date like '2%'").groupBy("symbol").agg(F.min("trade_date").alias("first"))
    some = [row.symbol for row in first.orderBy("first", "symbol").limit(3).collect()]
    stored = stored.where(F.col("symbol").isin(some))
    whole, early = (str(tmp_path_factory.mktemp(name)) for name in ("whole", "early"))
    write_table(stored, os.path.join(whole, "stored_bars.parquet"))
    write_table(stored.where("trade_date < '2013'"), os.path.join(early, "stored_bars.parquet"))
    return whole, early


def test_forecasts_see_only_earlier_days(spark, tables):
    small = {"num_trees": 4, "max_depth": 3}
    whole, early = (selection.walk_forward_forecast(spark, folder, **small).toPandas() for folder in tables)
    rows = bars.feature_table(spark, tables[0]).select("symbol", "date", "close").toPandas().sort_values(["symbol", "date"])
    by_symbol = rows.groupby("symbol")
    rows["target_date"], rows["actual"] = by_symbol["date"].shift(-1), by_symbol["close"].shift(-1) / rows["close"] - 1
    year = lambda column: column.map(lambda day: day.year)
    assert len(whole) == (year(rows["date"]) >= 2006).sum() and not whole.duplicated(["symbol", "date"]).any()
    merged = whole.merge(rows, on=["symbol", "date"], suffixes=("", "_expected"))
    assert merged["actual_return"].sub(merged["actual"]).abs().max() < 1e-12
    assert (merged["actual_return"].isna() == merged["target_date_expected"].isna()).all()
    for first in selection.FORECAST_BLOCKS:
        block = whole[year(whole["date"]).between(first, first + 4)]
        seen = rows[rows["target_date"].notna()]
        seen = seen[year(seen["target_date"]) < first]["actual"]
        assert (block["train_rows"] == len(seen)).all()
        if len(seen):
            assert block["predicted_return"].between(seen.min(), seen.max()).all()
    # The forests of 2006 and 2011 are the same without the bars after them.
    both = early.merge(whole, on=["symbol", "date"])
    both = both[both["date"].map(lambda day: (day.year, day.month) < (2012, 12))]
    assert len(both) and both["predicted_return_x"].sub(both["predicted_return_y"]).abs().max() < 1e-9


def test_forecasts_without_training_rows_are_null(spark, tables):
    found = selection.walk_forward_forecast(spark, tables[1], blocks=(1999,), num_trees=2).toPandas()
    assert (found["train_rows"] == 0).all() and found["predicted_return"].isna().all() and len(found)
