"""Refreshes that start from what the one before left."""

import datetime as dt
import os

from tickwork.plans import bars, refresh
from tickwork.sources.store import publish, published, write_table

D = dt.date


def _tables(spark, folder, as_of, days):
    """Deliveries and one request; there is no stored history."""
    landed = [
        (i, 0, "AAA", dt.datetime(2024, 1, d), *[float(d)] * 5, d, dt.datetime(2024, 1, 20)) for i, d in enumerate(days)
    ]
    schema = (
        "batch_id bigint, seq int, symbol string, ts timestamp_ntz, open double, high double, low double, "
        "close double, adj_close double, volume bigint, landed_at timestamp_ntz"
    )
    write_table(spark.createDataFrame(landed, schema), os.path.join(folder, "landed_bars.parquet"))
    request = spark.createDataFrame([(1, "aaa", as_of)], "request_id bigint, symbol string, as_of date")
    write_table(request, os.path.join(folder, "refresh_requests.parquet"))
    none = spark.createDataFrame([], "date date, kind string")
    write_table(none, os.path.join(folder, "session_exceptions.parquet"))
    return folder


def _days(table):
    return sorted(row.date.day for row in table.collect())


def test_two_runs_leave_what_one_run_leaves(spark, tmp_path):
    first = _tables(spark, str(tmp_path / "first"), D(2024, 1, 3), (2, 3, 4, 5))
    second = _tables(spark, str(tmp_path / "second"), D(2024, 1, 5), (2, 3, 4, 5))
    store = str(tmp_path / "store")
    assert _days(refresh.refresh_incremental(spark, first, store)) == [2, 3]
    assert _days(refresh.refresh_incremental(spark, second, store)) == [2, 3, 4, 5]
    assert _days(bars.loaded_bars(spark, second, store)) == _days(refresh.refresh_incremental(spark, second))
    # Repeating the last run publishes nothing.
    assert refresh.run_incremental_refresh(spark, second, store)[2] is None
    outcome = refresh.refresh_request_outcomes(spark, second).first()
    assert (outcome.outcome, outcome.fetched_days) == ("fetched", 4)


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    store = str(tmp_path / "store")
    assert published(spark, store) is None
    publish(spark.range(3), store)
    write_table(spark.range(5), os.path.join(store, "version-2-unfinished"))
    assert published(spark, store).count() == 3
