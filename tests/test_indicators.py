"""Indicators against a plain sequential loop over the same definitions."""

import datetime as dt
import math

import pytest

from tickwork.operators.features import feature_table
from tickwork.operators.indicators import add_indicators
from tickwork.schema import BAR_SCHEMA

TOL = 1e-6


def ramp(n, symbol="AAA", start=dt.date(2020, 1, 1)):
    """The indicator series: close = 100 + t/2 + (7t mod 11), t = 1..n."""
    rows = []
    for t in range(1, n + 1):
        close = 100 + t / 2 + (7 * t % 11)
        rows.append(
            (symbol, start + dt.timedelta(days=t - 1), close, close + 1 + t % 3, close - 1 - t % 2, close, 1000 + t)
        )
    return rows


def loop_indicators(rows):
    """Sequential reference implementation, one dict per row."""
    closes = [r[5] for r in rows]
    highs = [r[3] for r in rows]
    lows = [r[4] for r in rows]
    out = []
    g = l_ = 0.0
    e12 = e26 = sig = atr = 0.0
    trs = []
    num = {10: 0.0, 20: 0.0}
    den = {10: 0.0, 20: 0.0}
    for i, c in enumerate(closes):
        t = i + 1
        res = {}
        prev = closes[i - 1] if i else None
        d = c - prev if prev is not None else 0.0
        g = (1 - 1 / 14) * g + (1 / 14) * max(d, 0)
        l_ = (1 - 1 / 14) * l_ + (1 / 14) * max(-d, 0)
        res["rsi_14"] = None if t < 14 else (100.0 if l_ == 0 else 100 - 100 / (1 + g / l_))
        a12, a26 = 2 / 13, 2 / 27
        e12 = c if t == 1 else (1 - a12) * e12 + a12 * c
        e26 = c if t == 1 else (1 - a26) * e26 + a26 * c
        m = e12 - e26 if t >= 26 else None
        if t == 26:
            sig = m
        elif t > 26:
            sig = 0.8 * sig + 0.2 * m
        res["macd"] = m
        res["macd_signal"] = sig if t >= 34 else None
        for s in (10, 20):
            w = 1 - 2 / (s + 1)
            num[s] = w * num[s] + c
            den[s] = w * den[s] + 1
            res[f"ema_{s}"] = num[s] / den[s]
        tr = highs[i] - lows[i] if prev is None else max(highs[i] - lows[i], abs(highs[i] - prev), abs(lows[i] - prev))
        trs.append(tr)
        if t < 14:
            atr = 0.0
        elif t == 14:
            atr = sum(trs) / 14
        else:
            atr = atr + (tr - atr) / 14
        res["atr_14"] = atr
        res["returns"] = None if prev in (None, 0) else c / prev - 1
        for n in (10, 20, 50):
            res[f"ma_{n}"] = sum(closes[i - n + 1 : i + 1]) / n if t >= n else None
        if t >= 14:
            win = closes[i - 13 : i + 1]
            mu = sum(win) / 14
            res["rolling_std_14"] = math.sqrt(sum((x - mu) ** 2 for x in win) / 13)
        else:
            res["rolling_std_14"] = None
        if t >= 20:
            win = closes[i - 19 : i + 1]
            mu = sum(win) / 20
            sd = math.sqrt(sum((x - mu) ** 2 for x in win) / 20)
            res["bb_upper"], res["bb_lower"] = mu + 2 * sd, mu - 2 * sd
        else:
            res["bb_upper"] = res["bb_lower"] = None
        out.append(res)
    return out


def close_enough(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= max(TOL * abs(b), 1e-9)


@pytest.mark.parametrize("n", [60, 257, 513])
def test_indicators_match_loop(spark, n):
    rows = ramp(n)
    got = add_indicators(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("date").collect()
    want = loop_indicators(rows)
    assert len(got) == n
    for g, w in zip(got, want):
        for name, value in w.items():
            assert close_enough(g[name], value), (g["date"], name, g[name], value)


def test_fixture_values(spark):
    got = add_indicators(spark.createDataFrame(ramp(60), BAR_SCHEMA)).orderBy("date").collect()
    assert got[0]["ema_10"] == pytest.approx(107.5)
    assert got[1]["ema_10"] == pytest.approx(105.575)
    assert got[13]["rsi_14"] == pytest.approx(59.804726, abs=1e-6)
    assert got[25]["macd"] == pytest.approx(2.582472, abs=1e-6)
    assert got[33]["macd_signal"] == pytest.approx(2.633773, abs=1e-6)
    assert got[59]["atr_14"] == pytest.approx(6.644614, abs=1e-6)
    assert got[49]["bb_upper"] == pytest.approx(134.320738, abs=1e-6)


@pytest.mark.parametrize("n,rows", [(60, 11), (50, 1), (49, 0), (5, 0)])
def test_feature_table_row_counts(spark, n, rows):
    bars = spark.createDataFrame(ramp(n, start=dt.date(2010, 1, 1)), BAR_SCHEMA)
    assert feature_table(bars).count() == rows


def test_symbols_independent_and_order_free(spark):
    a = ramp(80, "AAA")
    b = [(s.replace("AAA", "BBB"), d, o * 2, h * 2, lo * 2, c * 2, v) for s, d, o, h, lo, c, v in ramp(70, "AAA")]
    mixed = list(reversed(a + b))
    both = add_indicators(spark.createDataFrame(mixed, BAR_SCHEMA).repartition(3))
    alone = add_indicators(spark.createDataFrame(a, BAR_SCHEMA))
    x = {r["date"]: r for r in both.where("symbol = 'AAA'").collect()}
    for r in alone.collect():
        for name in ("rsi_14", "macd_signal", "atr_14", "ema_20", "bb_lower"):
            assert close_enough(x[r["date"]][name], r[name])


def test_constant_and_monotone_series(spark):
    day = dt.date(2020, 1, 1)
    const = [("C", day + dt.timedelta(days=i), 5.0, 5.0, 5.0, 5.0, 1) for i in range(60)]
    up = [("U", day + dt.timedelta(days=i), 1.0 + i, 1.0 + i, 1.0 + i, 1.0 + i, 1) for i in range(60)]
    down = [("D", day + dt.timedelta(days=i), 100.0 - i, 100.0 - i, 100.0 - i, 100.0 - i, 1) for i in range(60)]
    rows = add_indicators(spark.createDataFrame(const + up + down, BAR_SCHEMA)).where("date = date'2020-02-29'").collect()
    by = {r["symbol"]: r for r in rows}
    assert by["C"]["rsi_14"] == 100.0
    assert abs(by["C"]["macd"]) < 1e-9 and abs(by["C"]["bb_width"]) < 1e-9 and abs(by["C"]["rolling_std_14"]) < 1e-9
    assert by["U"]["rsi_14"] == 100.0
    assert by["D"]["rsi_14"] == 0.0


def test_zero_close_gives_null_return(spark):
    day = dt.date(2020, 1, 1)
    rows = [("Z", day + dt.timedelta(days=i), 1.0, 1.0, 0.0, c, 1) for i, c in enumerate([2.0, 0.0, 3.0])]
    got = add_indicators(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("date").collect()
    assert got[1]["returns"] == -1.0 and got[1]["log_returns"] is None
    assert got[2]["returns"] is None and got[2]["log_returns"] is None
