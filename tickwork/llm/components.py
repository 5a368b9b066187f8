"""Connected components of a graph that does not fit one machine.

Two steps alternate until nothing changes. Each node sends its larger neighbours, then its
smaller ones, to the smallest node it knows. The edges turn into stars whose centres are
the smallest nodes of their components. Every round is a few joins and aggregations over
edges, written to the shared work folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwork.sources.store import table_path, write_table


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or smaller) neighbours with its smallest neighbour or itself."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next"))
    known = down.unionByName(down.select(F.col("next").alias("node"), F.col("node").alias("next"))) if larger else down
    least = known.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("least", "node").alias("least"))
    moved = known.join(least, "node")
    if larger:
        moved = moved.where(F.col("next") > F.col("node")).select(F.col("next").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("next").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and its ``root``, the smallest node it is connected with, for nodes other than roots.

    ``edges`` has two node columns ``a`` and ``b``; tables of the rounds go below ``folder``.
    """
    edges = edges.where(F.col("a") != F.col("b")).select("a", "b")
    before, turn = None, 0
    while True:
        edges = write_table(_towards_smallest(_towards_smallest(edges, True), False), table_path(folder, f"round-{turn}"))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = state, turn + 1
