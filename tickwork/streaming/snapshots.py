"""JSON responses streamed into the bar store: existing bars and first snapshots win.

State folder: ``base/`` (store at start), ``log/epoch=N/`` (bars of the
responses batch N accepted, with response id and fetch time) and
``quarantine/epoch=N/`` (rejected responses with their reason). The current
store adds, for each (symbol, date) the store lacks, the bar of the earliest
accepted response by (fetched_at, response_id), whichever batch brought it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwork.operators.refresh import refresh_snapshot, snapshot_new_dates
from tickwork.schema import BAR_COLUMNS
from tickwork.sources.payloads import payload_bars, rejected_responses
from tickwork.streaming.sources import epoch_path, read_or_none, run_to_end, table_stream


class SnapshotStore:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.base = os.path.join(state_dir, "base")
        self.log = os.path.join(state_dir, "log")
        self.quarantine = os.path.join(state_dir, "quarantine")
        self.checkpoint = os.path.join(state_dir, "checkpoint")

    def initialise(self, bars: DataFrame) -> None:
        if read_or_none(self.spark, self.base) is None:
            bars.select(*BAR_COLUMNS).write.mode("overwrite").parquet(self.base)

    def apply(self, batch: DataFrame, epoch: int) -> None:
        """Quarantine the batch's rejected responses and record its accepted bars."""
        batch.persist()
        try:
            rejected_responses(batch).write.mode("overwrite").parquet(epoch_path(self.quarantine, epoch))
            payload_bars(batch).write.mode("overwrite").parquet(epoch_path(self.log, epoch))
        finally:
            batch.unpersist()

    def current(self) -> DataFrame:
        base = self.spark.read.parquet(self.base)
        log = read_or_none(self.spark, self.log)
        if log is None:
            return base.select(*BAR_COLUMNS)
        return refresh_snapshot(base, snapshot_new_dates(base, log))

    def rejected(self) -> DataFrame | None:
        return read_or_none(self.spark, self.quarantine)


def refresh_snapshot_stream(spark: SparkSession, tables_dir: str, bars: DataFrame, state_dir: str) -> DataFrame:
    """Stream ``api_responses`` of ``tables_dir`` into a store starting from ``bars``."""
    store = SnapshotStore(spark, state_dir)
    store.initialise(bars)
    run_to_end(table_stream(spark, tables_dir, "api_responses"), store.apply, store.checkpoint)
    return store.current()
