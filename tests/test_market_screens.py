"""Market beta, returns after signals and the comparison of vendor feeds on small rows."""

import datetime as dt

import pytest

from tickwork.operators.merge import vendor_price_check
from tickwork.operators.screens import SIGNALS, market_beta, signal_forward_returns


def _day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_market_beta(spark):
    rows = [("A", _day(i), r) for i, r in enumerate([0.1, 0.2, -0.1, None])]
    rows += [("B", _day(i), 3 * r) for i, r in enumerate([0.1, 0.2, -0.1])] + [("C", _day(9), 0.5)]
    result = market_beta(spark.createDataFrame(rows, "symbol string, date date, returns double"))
    found = {r.symbol: (r.days, r.beta, r.correlation) for r in result.collect()}
    assert found["A"] == (3, pytest.approx(0.5), pytest.approx(1.0))
    assert found["B"] == (3, pytest.approx(1.5), pytest.approx(1.0))
    assert found["C"] == (1, None, None)


def test_market_beta_of_a_symbol_whose_returns_are_all_equal(spark):
    rows = [("A", _day(i), r) for i, r in enumerate([0.1, 0.2, -0.1])] + [("B", _day(i), 0.25) for i in range(3)]
    result = market_beta(spark.createDataFrame(rows, "symbol string, date date, returns double"))
    found = {r.symbol: (r.days, r.beta, r.correlation) for r in result.collect()}
    assert found["B"] == (3, pytest.approx(0.0), None) and found["A"][2] == pytest.approx(1.0)


def test_returns_after_signals(spark):
    closes = [10.0, 11.0, 0.0, 12.0, 6.0, 9.0]
    rsi = [20.0, 30.0, 10.0, 80.0, None, 25.0]
    fast = [None, 1.0, 2.0, 3.0, 1.0, 1.0]
    rows = [("A", _day(i), closes[i], rsi[i], fast[i], 2.0, 11.5, 6.5) for i in range(6)]
    schema = "symbol string, date date, close double, rsi_14 double, ma_10 double, ma_50 double, bb_upper double, bb_lower double"
    result = signal_forward_returns(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.signal, r.horizon) for r in result) == sorted((s, h) for s in SIGNALS for h in (1, 5, 20))
    found = {(r.signal, r.horizon): (r.events, r.mean_return, r.hit_rate) for r in result}
    assert found["oversold", 1] == (1, pytest.approx(0.1), 1.0)
    assert found["oversold", 5] == (1, pytest.approx(-0.1), 0.0)
    assert found["cross_up", 1] == (1, pytest.approx(-0.5), 0.0)
    assert found["cross_down", 1] == (1, pytest.approx(0.5), 1.0)
    assert found["above_band", 1] == (1, pytest.approx(-0.5), 0.0)
    assert found["below_band", 1] == (1, pytest.approx(0.5), 1.0)
    assert found["any_day", 1][0] == 4
    assert found["any_day", 20] == (0, None, None)


def test_vendor_price_check(spark):
    at = [dt.datetime(2024, 1, d) for d in (10, 11)]
    deliveries = [("A", _day(0), 1.0, at[0], 1, 0), ("A", _day(0), 2.0, at[1], 0, 0), ("A", _day(0), None, at[1], 5, 0)]
    deliveries += [("B", _day(0), 4.0, at[0], 1, 1)]
    frames = [("A", _day(0), 2.5, 7), ("A", _day(0), 9.0, 6), ("C", _day(0), 3.0, 7)]
    responses = [("C", _day(0), 3.0, at[0], 1), ("B", _day(0), float("nan"), at[0], 2)]
    result = vendor_price_check(
        spark.createDataFrame(deliveries, "symbol string, date date, close double, landed_at timestamp_ntz, batch_id bigint, seq int"),
        spark.createDataFrame(frames, "symbol string, date date, close double, download_id bigint"),
        spark.createDataFrame(responses, "symbol string, date date, close double, fetched_at timestamp_ntz, response_id bigint"),
    )
    rows = [tuple(row) for row in result.drop("date").orderBy("symbol").collect()]
    assert rows == [("A", 2.0, 2.5, None, 0.5), ("C", None, 3.0, 3.0, 0.0)]
