"""Refresh jobs: keep the bar store current from deliveries, snapshots and frames.

Jobs that change the store write the merged store to a new run folder and
return it read back; a job whose run added nothing writes nothing and returns
the store as loaded. Quarantine tables and run reports land beside the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.operators import merge, refresh, replay
from tickwork.operators.sessions import full_day_gate as gate_requests
from tickwork.plans.bars import loaded_bars
from tickwork.sources import frames, payloads
from tickwork.sources.landed import typed_landed_bars, typed_landed_rows
from tickwork.sources.store import publish, published, run_folder, table_path, write_table
from tickwork.sources.tables import read_table


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_landed_bars(read_table(spark, tables_dir, "landed_bars"))


def _landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed landed rows with their copies, for jobs that copies cannot change."""
    return typed_landed_rows(read_table(spark, tables_dir, "landed_bars"))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "refresh_requests")


def _exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "session_exceptions")


def landed_bars_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landed(spark, tables_dir)


def stored_last_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.stored_last_date(_requests(spark, tables_dir), loaded_bars(spark, tables_dir))


def full_day_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate_requests(_requests(spark, tables_dir), _exceptions(spark, tables_dir))


def _windows(spark: SparkSession, tables_dir: str, bars: DataFrame) -> DataFrame:
    return refresh.fetch_windows(_requests(spark, tables_dir), _exceptions(spark, tables_dir), bars)


def _written_windows(spark: SparkSession, tables_dir: str, bars: DataFrame, job: str) -> DataFrame:
    """The fetch windows as a table: its known size lets Spark broadcast it and filter deliveries in place."""
    return write_table(_windows(spark, tables_dir, bars), table_path(run_folder(bars, job), "windows"))


def fetch_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    windows = _windows(spark, tables_dir, loaded_bars(spark, tables_dir))
    return windows.select("request_id", "symbol", "fetch_start", "fetch_end")


def landed_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    windows = _written_windows(spark, tables_dir, loaded_bars(spark, tables_dir), "landed_range_scan")
    return refresh.landed_range_scan(windows, _landed_rows(spark, tables_dir))


def run_incremental_refresh(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> tuple[DataFrame, DataFrame, str | None]:
    """Gated incremental refresh; returns (bars, additions, run folder or None).

    With a ``store`` location, the run starts from the bars published there and
    publishes the new ones, which the next run and the feature job then read.

    When no symbol gained bars, no store, additions or report are written and
    the loaded store is returned. The loaded store feeds the windows and the new
    store, and the additions are looked at before they are written, so both are
    kept for the run (spilling to disk as needed; a lost block is recomputed
    from the input) instead of being computed twice.
    """
    bars = loaded_bars(spark, tables_dir, store).persist(StorageLevel.MEMORY_AND_DISK)
    windows = _written_windows(spark, tables_dir, bars, "fetch_windows")
    landed = _landed_rows(spark, tables_dir)
    additions = refresh.incremental_additions(windows, landed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if additions.isEmpty():
            return loaded_bars(spark, tables_dir, store), spark.createDataFrame([], additions.schema), None
        run_dir = run_folder(bars, "refresh_incremental")
        added = write_table(additions, table_path(run_dir, "additions"))
        merged = refresh.refresh_incremental(bars, added)
        outcomes = refresh.request_outcomes(
            _requests(spark, tables_dir), _exceptions(spark, tables_dir), windows, landed
        )
        write_table(outcomes, table_path(run_dir, "request_outcomes"))
        merged = publish(merged, store) if store else write_table(merged, table_path(run_dir, "bars"))
        return merged, added, run_dir
    finally:
        additions.unpersist()
        bars.unpersist()


def refresh_incremental(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    bars, _, _ = run_incremental_refresh(spark, tables_dir, store)
    return bars


def refresh_replay(
    spark: SparkSession, tables_dir: str, store: str | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Build the bar store from nothing by replaying every refresh, each bar with the request that added it.

    With a ``store`` location, the replay continues from the bars published there; requests
    that have been replayed before add nothing. ``until`` leaves out later requests.
    """
    requests = _requests(spark, tables_dir)
    if until is not None:
        requests = requests.where(F.col("requested_at") <= F.lit(until))
    run_dir = run_folder(requests, "refresh_replay")
    location = store or table_path(run_dir, "store")
    landed, stored = _landed_rows(spark, tables_dir), published(spark, location)
    runs = replay.productive_runs(requests, _exceptions(spark, tables_dir), landed, stored)
    added = replay.replayed_bars(write_table(runs, table_path(run_dir, "runs")), landed)
    added = write_table(added, table_path(run_dir, "additions"))
    if stored is None:
        return publish(added, location)
    return stored if added.isEmpty() else publish(stored.unionByName(added, allowMissingColumns=True), location)


def changed_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = loaded_bars(spark, tables_dir)
    windows = _written_windows(spark, tables_dir, bars, "changed_symbols")
    return refresh.changed_symbols(bars, refresh.incremental_additions(windows, _landed_rows(spark, tables_dir)))


def refresh_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the store and return the report written beside it.

    A refresh that adds nothing leaves no store, so its report stands alone.
    """
    _, _, run_dir = run_incremental_refresh(spark, tables_dir)
    if run_dir is not None:
        return spark.read.parquet(table_path(run_dir, "request_outcomes"))
    bars = loaded_bars(spark, tables_dir)
    windows = _written_windows(spark, tables_dir, bars, "fetch_windows")
    outcomes = refresh.request_outcomes(
        _requests(spark, tables_dir), _exceptions(spark, tables_dir), windows, _landed_rows(spark, tables_dir)
    )
    return write_table(outcomes, table_path(run_folder(bars, "refresh_request_outcomes"), "request_outcomes"))


def unknown_symbol_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    unknown = refresh.unknown_symbol_requests(
        _requests(spark, tables_dir), loaded_bars(spark, tables_dir), _landed_rows(spark, tables_dir)
    )
    return write_table(unknown, table_path(run_folder(unknown, "unknown_symbol_requests"), "quarantine"))


def late_deliveries(spark: SparkSession, tables_dir: str, limit: int = 7) -> DataFrame:
    return refresh.late_deliveries(_landed_rows(spark, tables_dir), loaded_bars(spark, tables_dir), limit)


def merge_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.merge_keep_last(loaded_bars(spark, tables_dir), _landed_rows(spark, tables_dir))


def merge_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.merge_keep_first(loaded_bars(spark, tables_dir), _landed_rows(spark, tables_dir))


def merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.merge_conflicts(loaded_bars(spark, tables_dir), _landed(spark, tables_dir))


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def payload_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = _responses(spark, tables_dir)
    write_table(payloads.rejected_responses(responses), table_path(run_folder(responses, "payload_validate"), "rejected"))
    return payloads.payload_validate(responses)


def payload_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.payload_bars(_responses(spark, tables_dir))


def payload_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.payload_row_count(_responses(spark, tables_dir))


def latest_snapshot_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.latest_snapshot_per_symbol(_responses(spark, tables_dir))


def response_outcomes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.response_outcomes_by_day(_responses(spark, tables_dir))


def snapshot_new_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.snapshot_new_dates(loaded_bars(spark, tables_dir), payloads.payload_bars(_responses(spark, tables_dir)))


def refresh_snapshot(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Snapshot refresh: quarantine rejected responses, add missing days, write a new store.

    A ``store`` location is read and published as by :func:`run_incremental_refresh`.
    """
    responses = _responses(spark, tables_dir)
    bars = loaded_bars(spark, tables_dir, store)
    run_dir = run_folder(bars, "refresh_snapshot")
    write_table(payloads.rejected_responses(responses), table_path(run_dir, "rejected"))
    added = write_table(
        refresh.snapshot_new_dates(bars, payloads.payload_bars(responses)), table_path(run_dir, "additions")
    )
    if added.isEmpty():
        return bars
    merged = refresh.refresh_snapshot(bars, added)
    return publish(merged, store) if store else write_table(merged, table_path(run_dir, "bars"))


def vendor_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.vendor_price_check(
        _landed_rows(spark, tables_dir),
        vendor_frame_flatten(spark, tables_dir),
        payloads.payload_bars(_responses(spark, tables_dir)),
    )


def vendor_frame_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frames.vendor_frame_flatten(read_table(spark, tables_dir, "frame_downloads"))


def refresh_from_frames(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge vendor frames into the bars, which are read from and published at ``store`` if given."""
    bars = loaded_bars(spark, tables_dir, store)
    merged = refresh.refresh_from_frames(bars, vendor_frame_flatten(spark, tables_dir))
    return publish(merged, store) if store else write_table(merged, table_path(run_folder(bars, "refresh_from_frames"), "bars"))
