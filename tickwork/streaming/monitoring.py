"""Delivery monitoring over a stream of landed rows.

Each micro-batch records its distinct (landed_day, symbol, batch_id, seq)
rows under ``log/epoch=N``; the report aggregates the whole log, so re-sent
copies in later batches count once, rows arriving after later landing days
still count in their own day, and a replayed batch overwrites its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.streaming.sources import epoch_path, read_or_none, run_to_end, table_stream


class DeliveryCounts:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.log = os.path.join(state_dir, "log")
        self.checkpoint = os.path.join(state_dir, "checkpoint")

    def apply(self, batch: DataFrame, epoch: int) -> None:
        rows = batch.select(
            F.to_date("landed_at").alias("landed_day"),
            "symbol",
            "batch_id",
            "seq",
            F.to_date("ts").alias("bar_day"),
        ).dropDuplicates(["batch_id", "seq"])
        rows.write.mode("overwrite").parquet(epoch_path(self.log, epoch))

    def report(self) -> DataFrame:
        log = read_or_none(self.spark, self.log)
        if log is None:
            return self.spark.createDataFrame(
                [], "landed_day date, symbol string, deliveries bigint, bar_rows bigint, oldest_bar date"
            )
        return log.groupBy("landed_day", "symbol").agg(
            F.count_distinct("batch_id").alias("deliveries"),
            F.count_distinct("batch_id", "seq").alias("bar_rows"),
            F.min("bar_day").alias("oldest_bar"),
        )


def delivery_counts_by_day(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    counts = DeliveryCounts(spark, state_dir)
    run_to_end(table_stream(spark, tables_dir, "landed_bars"), counts.apply, counts.checkpoint)
    return counts.report()
