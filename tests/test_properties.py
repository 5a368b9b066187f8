"""Properties that hold for any input: prefixes, bounds and repeatable merges."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwork.operators.indicators import add_indicators
from tickwork.operators.merge import merge_keep_first, merge_keep_last
from tickwork.operators.refresh import refresh_snapshot, snapshot_new_dates
from tickwork.plans.bars import loaded_bars
from tickwork.schema import BAR_SCHEMA, FEATURE_COLUMNS
from tickwork.sources import payloads
from tickwork.sources.tables import read_table

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
DAY0 = dt.date(2021, 3, 1)

prices = st.lists(st.floats(min_value=1.0, max_value=500.0, allow_nan=False), min_size=30, max_size=90)


def bars_of(closes, symbol="PRP"):
    rows = []
    for i, c in enumerate(closes):
        c = round(c, 2)
        rows.append((symbol, DAY0 + dt.timedelta(days=i), c, c + 1.0, max(c - 1.0, 0.5), c, 1000 + i))
    return rows


@SLOW
@given(closes=prices, cut=st.integers(min_value=5, max_value=29))
def test_later_bars_never_change_earlier_features(spark, closes, cut):
    full = add_indicators(spark.createDataFrame(bars_of(closes), BAR_SCHEMA))
    head = add_indicators(spark.createDataFrame(bars_of(closes[:cut]), BAR_SCHEMA))
    got = {r["date"]: r for r in full.collect()}
    for r in head.collect():
        for c in FEATURE_COLUMNS:
            a, b = r[c], got[r["date"]][c]
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9), c


@SLOW
@given(closes=prices)
def test_rsi_stays_between_0_and_100(spark, closes):
    rsi = add_indicators(spark.createDataFrame(bars_of(closes), BAR_SCHEMA)).select("rsi_14").collect()
    values = [r[0] for r in rsi if r[0] is not None]
    assert values and all(0.0 <= v <= 100.0 for v in values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_refresh_adds_nothing_twice(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    bars = loaded_bars(spark, tables)
    snapshot = payloads.payload_bars(read_table(spark, tables, "api_responses"))
    once = refresh_snapshot(bars, snapshot_new_dates(bars, snapshot))
    assert snapshot_new_dates(once, snapshot).count() == 0
    assert bars.exceptAll(once.select(*bars.columns)).count() == 0
