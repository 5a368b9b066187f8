"""Verdicts on response bodies that lenient parsers misread. The bodies are made up for the test."""

import datetime as dt

import pytest

from tickwork.sources.payloads import payload_bars, payload_row_count, payload_validate

DAY = '"2024-01-02": {"4. close": "10.5"}'
GOOD = '{"Time Series (Daily)": {' + DAY + "}}"


def _responses(spark, body):
    row = (1, "AAA", dt.datetime(2024, 1, 3), 200, body)
    return spark.createDataFrame([row], "response_id bigint, symbol string, fetched_at timestamp_ntz, status int, body string")


@pytest.mark.parametrize(
    "body,accepted",
    [
        (GOOD, True),
        (" " + GOOD + "\n", True),
        ('{"Time Series (Daily)": {}}', True),
        ('{"Time Series (Daily)": {"2024-01-02": "x"}}', True),
        (GOOD + "<html>", False),
        (GOOD + GOOD, False),
        (GOOD + "," + GOOD, False),
        (GOOD.replace('"', "'"), False),
        (GOOD[:-1], False),
        ("[" + GOOD + "]", False),
        ('{"Time Series (Daily)": "x"}', False),
        ('{"Time Series (Daily)": null}', False),
        ("{}", False),
        ("7", False),
        ("", False),
        (None, False),
    ],
)
def test_verdicts(spark, body, accepted):
    assert payload_validate(_responses(spark, body)).first().accepted is accepted


def test_the_last_of_a_repeated_day_counts(spark):
    body = GOOD.replace(DAY, DAY + ', "2024-01-02": {"4. close": "11.5"}')
    assert [r.close for r in payload_bars(_responses(spark, body)).collect()] == [11.5]
    assert payload_row_count(_responses(spark, body)).first().bars == 1
