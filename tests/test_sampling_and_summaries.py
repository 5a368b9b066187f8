"""Sampling, quantile and attribution summaries against brute-force computations."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwork.operators import sampling, screens
from tickwork.plans.selection import reduce_features


def _rows(spark, n, parts=4):
    rows = [(f"S{i % 7}", dt.date(2020, 1, 1) + dt.timedelta(days=i // 7), float(i), float(i % 13)) for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, date date, close double, x double").repartition(parts)


def test_sample_is_exact_size_distinct_and_layout_free(spark):
    rows = _rows(spark, 500)
    a = sampling.sample_n(rows, 100, 42, ["symbol", "date"]).collect()
    b = sampling.sample_n(rows.repartition(9).orderBy(F.rand(3)), 100, 42, ["symbol", "date"]).collect()
    assert len(a) == 100 and len({(r["symbol"], r["date"]) for r in a}) == 100
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert set(a[0].asDict()) == {"symbol", "date", "close", "x"}
    other = sampling.sample_n(rows, 100, 7, ["symbol", "date"]).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, a))


def test_short_table_is_returned_whole(spark):
    rows = _rows(spark, 30)
    assert sampling.sample_n(rows, 1000, 42, ["symbol", "date"]).count() == 30


def test_sample_targets_match_their_rows(spark):
    rows = _rows(spark, 300)
    sample = sampling.sample_n(rows, 50, 42, ["symbol", "date"])
    paired = sampling.with_target(sample, rows, ["symbol", "date"], "close").collect()
    truth = {(r["symbol"], r["date"]): r["close"] for r in rows.collect()}
    assert len(paired) == 50
    assert all(truth[(r["symbol"], r["date"])] == r["target"] for r in paired)


def test_quantiles_within_rank_bound(spark):
    rng = np.random.default_rng(3)
    data = [("A", float(v)) for v in rng.normal(size=3000)] + [("B", float(v)) for v in rng.exponential(size=800)]
    data.append(("C", 0.5))
    df = spark.createDataFrame(data, "symbol string, returns double").union(
        spark.createDataFrame([("A", None)], "symbol string, returns double")
    )
    got = {r["symbol"]: r for r in screens.return_quantiles_approx(df).collect()}
    for sym in ("A", "B", "C"):
        values = sorted(v for s, v in data if s == sym)
        n = len(values)
        assert got[sym]["n"] == n
        prev = -math.inf
        for q, name in zip(screens.QUANTILES, ["p01", "p05", "p50", "p95", "p99"]):
            p = got[sym][name]
            assert p in values and p >= prev
            prev = p
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_reduced_table_keeps_rank_order_then_target(spark):
    features = spark.createDataFrame([("A", dt.date(2024, 1, 2), 1.0, 2.0, 3.0, 9.0)],
                                     "symbol string, date date, p double, q double, r double, close double")
    ranking = spark.createDataFrame([("q", 5.0, 1), ("r", 2.0, 2), ("p", 1.0, 3)], "feature string, importance double, rank int")
    assert reduce_features(features, ranking, k=2).columns == ["symbol", "date", "q", "r", "close"]
