"""Seeded exact-size sampling without replacement.

Each row gets a pseudo-random score from a hash of the seed and its key, and
the ``n`` lowest scores are kept. The score depends only on the key, so the
same input and seed give the same rows whatever the partitioning or input
order; ``orderBy().limit(n)`` runs as a distributed top-n that keeps ``n``
rows per task and merges them, never sorting the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_n(rows: DataFrame, n: int, seed: int, keys: list[str]) -> DataFrame:
    """Exactly ``min(n, count)`` distinct rows, each equally likely; columns unchanged."""
    score = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    ordered = rows.withColumn("_score", score).orderBy("_score", *keys).limit(n)
    return ordered.drop("_score")


def with_target(sample: DataFrame, rows: DataFrame, keys: list[str], target: str) -> DataFrame:
    """The sampled keys with ``target`` looked up in ``rows`` by key.

    The sample holds at most ``n`` rows, a bound set by the caller, so it is
    broadcast and the full table is never shuffled.
    """
    lookup = rows.select(*keys, F.col(target).alias("target"))
    return lookup.join(F.broadcast(sample.select(*keys)), keys, "inner").select(*keys, "target")
