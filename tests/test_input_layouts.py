"""Inputs in other layouts and with stray characters, which the loaders must take or reject."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwork.functions.dates import parse_date_lenient
from tickwork.functions.numbers import whole_number
from tickwork.operators.sessions import exception_days, normalise_symbol


def test_stray_characters(spark):
    row = spark.range(1).select(
        parse_date_lenient(F.lit("2024-01-02\n")).alias("newline"), parse_date_lenient(F.lit("2024-01-02")).alias("day"),
        whole_number(F.lit("9" * 25)).alias("huge"), whole_number(F.lit("12.0")).alias("whole"),
        normalise_symbol(F.lit("\t vxq \n")).alias("symbol"),
    ).first()
    assert tuple(row) == (None, dt.date(2024, 1, 2), None, 12, "VXQ")
    days = spark.createDataFrame([(dt.date(2024, 1, 1), "Holiday\n"), (dt.date(2024, 1, 1), "holiday ")], "date date, kind string")
    assert [r.kind for r in exception_days(days).collect()] == ["holiday"]
