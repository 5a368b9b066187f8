"""Reading stored history CSV (absent, empty, dirty) and bare landed response files."""

import datetime as dt
import os
import tempfile

import pytest

from tickwork.schema import STORED_BAR_SCHEMA
from tickwork.sources import payloads
from tickwork.sources.history import invalid_history_rows, load_history


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_bare_response_files(spark):
    root = tempfile.mkdtemp(prefix="bodies-", dir="/tmp")
    # Made-up vendor bodies: one good, one throttling note, one HTML page.
    _write(
        os.path.join(root, "a.json"),
        '{"Meta Data": {"2. Symbol": "aaa "}, "Time Series (Daily)": {'
        '"2024-01-03": {"1. open": "2", "2. high": "3", "3. low": "1", "4. close": "2.5", "5. volume": "700.0"},'
        '"2024-01-02": {"1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": "1.5", "5. volume": "600"}}}',
    )
    _write(os.path.join(root, "b.json"), '{"Note": "call frequency exceeded"}')
    _write(os.path.join(root, "c.json"), "<html><body>busy</body></html>")
    responses = payloads.read_payload_files(spark, root)
    verdicts = payloads.payload_validate(responses).collect()
    assert responses.select("response_id").distinct().count() == 3
    assert [r["symbol"] for r in verdicts if r["accepted"]] == ["AAA"]
    assert sorted(r["reject_reason"] for r in verdicts if not r["accepted"]) == ["no_series", "no_series"]
    bars = sorted(payloads.payload_bars(responses).select("date", "close", "volume").collect())
    assert [tuple(b) for b in bars] == [(dt.date(2024, 1, 2), 1.5, 600), (dt.date(2024, 1, 3), 2.5, 700)]


def test_text_range_keeps_every_row_the_parsed_range_keeps(spark):
    from tickwork.sources.history import date_range_filter, stored_rows_in_range, typed_history_rows

    texts = ["2000-12-31", "2000-12-31 00:00:00", "2001-01-01", "2001-01-01 00:00:00", "2013-05-06",
             "2025-06-30", "2025-06-30 00:00:00", "2025-07-01", "junk", "", None, "2024-02-30"]
    rows = spark.createDataFrame([("AAA", t, 1.0, 1.0, 1.0, 1.0, 1) for t in texts], STORED_BAR_SCHEMA)
    exact = date_range_filter(typed_history_rows(rows).where("date is not null"), "2001-01-01", "2025-06-30")
    pushed = date_range_filter(
        typed_history_rows(stored_rows_in_range(rows, "2001-01-01", "2025-06-30")).where("date is not null"),
        "2001-01-01", "2025-06-30",
    )
    assert sorted(r["trade_date"] for r in pushed.collect()) == sorted(r["trade_date"] for r in exact.collect())
    assert len(exact.collect()) == 5
