"""Refresh, merge, payload and frame jobs against their reference SQL."""

import os

import pytest

from oracle import compare, duck
from tickwork.plans import refresh, refresh_sql

CASES = [
    ("landed_bars_typed", ["batch_id", "seq"]),
    ("stored_last_date", ["symbol"]),
    ("full_day_gate", ["request_id"]),
    ("fetch_windows", ["request_id"]),
    ("landed_range_scan", ["request_id", "batch_id", "seq"]),
    ("refresh_incremental", ["symbol", "date"]),
    ("changed_symbols", ["symbol"]),
    ("refresh_request_outcomes", ["request_id"]),
    ("unknown_symbol_requests", ["request_id"]),
    ("late_deliveries", ["batch_id", "seq"]),
    ("merge_keep_last", ["symbol", "date"]),
    ("merge_keep_first", ["symbol", "date"]),
    ("merge_conflicts", ["symbol", "date"]),
    ("payload_validate", ["response_id"]),
    ("payload_bars", ["response_id", "date"]),
    ("payload_row_count", ["response_id"]),
    ("latest_snapshot_per_symbol", ["symbol"]),
    ("response_outcomes_by_day", ["fetched_day", "outcome"]),
    ("snapshot_new_dates", ["symbol", "date"]),
    ("refresh_snapshot", ["symbol", "date"]),
    ("vendor_frame_flatten", ["download_id", "symbol", "date"]),
    ("refresh_from_frames", ["symbol", "date"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,keys", CASES)
def test_refresh_job_matches_sql(spark, data_root, folder, name, keys):
    tables = os.path.join(data_root, folder)
    sql = getattr(refresh_sql, f"{name.upper()}_SQL")
    compare(getattr(refresh, name)(spark, tables), duck(tables), sql, keys)
