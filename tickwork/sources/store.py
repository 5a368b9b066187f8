"""Writing job outputs as Parquet tables under fresh run folders.

A refreshed store is always written to a new folder, never over the input it
was read from: Spark reads lazily, so overwriting the source mid-job would
lose data. Rerunning a job writes the same content to another new folder, and
a location that already holds a table is never replaced.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickwork.session import new_run_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the new location ``path`` and read it back.

    The location must not exist yet: jobs write into fresh run folders, and a
    table that is already there is never replaced.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_folder(df: DataFrame, job: str) -> str:
    """A new folder for one run of ``job`` under the session's shared work root."""
    return new_run_dir(df.sparkSession, job)


def table_path(run_dir: str, name: str) -> str:
    return os.path.join(run_dir, name)


def _publications(spark: SparkSession, location: str) -> DataFrame | None:
    try:
        return spark.read.schema("version bigint, folder string").parquet(table_path(location, "published"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def published_folder(spark: SparkSession, location: str) -> str | None:
    """The folder last published at ``location``, or None before the first time."""
    listed = _publications(spark, location)
    newest = None if listed is None else listed.orderBy(F.desc("version")).first()
    return None if newest is None else table_path(location, newest.folder)


def publish_folder(spark: SparkSession, location: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder at ``location``, then make it the published one.

    A version is listed only once it has been written in full, so a stop midway
    leaves the last published folder in place. Older versions stay for readers
    that have begun with them. One job at a time may publish.
    """
    listed = _publications(spark, location)
    last = 0 if listed is None else listed.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    folder = f"version-{last + 1}-{uuid.uuid4().hex}"
    write(table_path(location, folder))
    entry = spark.range(1).select(F.lit(last + 1).cast("bigint").alias("version"), F.lit(folder).alias("folder"))
    entry.write.mode("append").parquet(table_path(location, "published"))
    return table_path(location, folder)


def published(spark: SparkSession, location: str) -> DataFrame | None:
    """The table last published at ``location``, or None before the first time."""
    folder = published_folder(spark, location)
    return None if folder is None else spark.read.parquet(folder)


def publish(table: DataFrame, location: str) -> DataFrame:
    """Write ``table`` as the next version at ``location`` and make it the published one."""
    spark = table.sparkSession
    return spark.read.parquet(publish_folder(spark, location, lambda path: write_table(table, path)))
