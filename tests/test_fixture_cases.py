"""Hand-checked cases: calendar fields, the full-day gate, refresh semantics, JSON verdicts
and a planted signal through training, attribution and ranking. All rows are invented."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwork.functions.dates import calendar_columns
from tickwork.operators.merge import merge_keep_first, merge_keep_last
from tickwork.operators.refresh import fetch_windows, incremental_additions, refresh_incremental
from tickwork.operators.sessions import full_day_gate
from tickwork.schema import BAR_SCHEMA
from tickwork.sources import payloads

D = dt.date

CALENDAR = [
    (D(2021, 1, 1), 4, 53, 1, 1, 0, 0),
    (D(2024, 2, 28), 2, 9, 2, 1, 0, 0),
    (D(2024, 2, 29), 3, 9, 2, 1, 1, 0),
    (D(2024, 3, 28), 3, 13, 3, 1, 0, 0),
    (D(2024, 3, 31), 6, 13, 3, 1, 1, 1),
    (D(2024, 12, 30), 0, 1, 12, 4, 0, 0),
    (D(2024, 12, 31), 1, 1, 12, 4, 1, 1),
]


def test_calendar_fields(spark):
    df = spark.createDataFrame([(r[0],) for r in CALENDAR], "date date")
    got = sorted(tuple(r) for r in df.select("date", *calendar_columns(F.col("date"))).collect())
    assert got == CALENDAR


EXCEPTIONS = [(D(2024, 7, 3), "early_close"), (D(2024, 7, 4), "Holiday "), (D(2024, 7, 4), "holiday")]


def test_gate_passes_full_sessions_only(spark):
    requests = spark.createDataFrame(
        [(i, " aaa", D(2024, 7, 2 + i)) for i in range(6)], "request_id bigint, symbol string, as_of date"
    )
    exceptions = spark.createDataFrame(EXCEPTIONS, "date date, kind string")
    got = sorted((r["as_of"], r["symbol"]) for r in full_day_gate(requests, exceptions).collect())
    assert got == [(D(2024, 7, 2), "AAA"), (D(2024, 7, 5), "AAA")]


def _stored(spark):
    rows = [("AAA", D(2024, 1, 2), 10.0, 10.0, 10.0, 10.0, 1), ("AAA", D(2024, 1, 4), 12.0, 12.0, 12.0, 12.0, 1)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _closes(df):
    return [r["close"] for r in df.orderBy("date").collect()]


GOOD = (
    '{"Time Series (Daily)": {'
    '"2024-01-03": {"1. open": "10.5", "2. high": "12.0", "3. low": "10.0", "4. close": "11.0", "5. volume": "1200"},'
    '"2024-01-02": {"1. open": "10.0", "2. high": "11.0", "3. low": "9.5", "4. close": "10.5", "5. volume": "1000"}}}'
)


def test_json_verdicts_and_bars(spark):
    rows = [
        (1, "AAA", 200, GOOD),
        (2, "AAA", 200, '{"Meta Data": {"2. Symbol": "AAA"}, ' + GOOD[1:]),
        (3, "AAA", 500, GOOD),
        (4, "AAA", 200, '{"Note": "x"}'),
        (5, "AAA", 200, "not json"),
        (6, "AAA", 200, '{"Time Series (Daily)": {}}'),
        (7, "AAA", 200, None),
    ]
    responses = spark.createDataFrame(rows, "response_id bigint, symbol string, status int, body string").withColumn(
        "fetched_at", F.lit(dt.datetime(2024, 1, 4, 9))
    )
    verdicts = {r["response_id"]: r["reject_reason"] for r in payloads.payload_validate(responses).collect()}
    assert verdicts == {1: None, 2: None, 3: "bad_status", 4: "no_series", 5: "no_series", 6: None, 7: "no_series"}
    bars = sorted((r["response_id"], r["date"], r["close"], r["volume"]) for r in payloads.payload_bars(responses).collect())
    assert bars == [(1, D(2024, 1, 2), 10.5, 1000), (1, D(2024, 1, 3), 11.0, 1200),
                    (2, D(2024, 1, 2), 10.5, 1000), (2, D(2024, 1, 3), 11.0, 1200)]
