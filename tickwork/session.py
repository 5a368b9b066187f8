"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# The JVM compiles no method with more bytes of code than this; it interprets them, several times slower.
LARGEST_COMPILED_METHOD = 8000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tickwork") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Run jobs over rows of many columns without generated methods too large for the JVM to compile.

    Where a whole stage would need such a method, Spark runs its operators one by one.
    The session's own limit is back in place afterwards.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), LARGEST_COMPILED_METHOD)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def work_root(spark: SparkSession) -> str:
    """The shared folder that jobs write tables and stream progress into.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session with
    no such setting gets a fresh private folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tickwork jobs")
        configured = tempfile.mkdtemp(prefix="tickwork-")
        spark.sparkContext.setCheckpointDir(configured)
    if configured.startswith("file:"):
        configured = configured[len("file:"):]
    return configured


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared work root."""
    path = os.path.join(work_root(spark), "tickwork", job, f"run-{uuid.uuid4().hex}")
    return path
