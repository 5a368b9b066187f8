"""Access to the Parquet tables a job reads, by table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters.

    With a ``schema``, files are read as its columns, and other columns are ignored.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))
