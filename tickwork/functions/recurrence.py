"""First-order linear recurrences with native Spark windows.

Exponential smoothers (EMA, Wilder's RSI and ATR averages, MACD legs) follow
``y[t] = r * y[t-1] + b[t]`` with ``y[0] = 0``. A window cannot read its own
previous output, and the closed form ``y[t] = r^t * sum(b[i] * r^-i)``
overflows on long series. So the closed form is applied in blocks of ``B`` rows:

1. ``block = (t - 1) div B`` and ``j = (t - 1) mod B + 1``;
2. ``local = r^j * running sum of b * r^-j`` within (partition, block);
3. ``carry`` folds the closing ``local`` of every earlier block with
   ``c <- r^B * c + local_end`` (an ``aggregate`` over the collected block ends);
4. ``y = local + r^j * carry``.

Both windows keep the caller's partitioning, so no shuffle is added, and every
step stays inside the JVM. The block size keeps ``r^-B`` far from overflow.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BLOCK = 256
# Largest power of ten that r^-j may reach inside a block.
MAX_EXPONENT = 200.0


@dataclass(frozen=True)
class Recurrence:
    """``name[t] = r * name[t-1] + b[t]``, starting from zero."""

    name: str
    r: float
    b: Column


def block_size(rs: list[float]) -> int:
    size = MAX_BLOCK
    for r in rs:
        if 0.0 < r < 1.0:
            size = min(size, max(1, int(MAX_EXPONENT / math.log10(1.0 / r))))
    return size


def add_recurrences(
    df: DataFrame,
    recurrences: list[Recurrence],
    partition_cols: list[str],
    order_col: str,
    index_col: str,
) -> DataFrame:
    """Add one column per recurrence, evaluated per partition in ``order_col`` order.

    ``index_col`` holds the 1-based row position within the partition. ``r``
    must lie in ``[0, 1)``; with ``r = 0`` the result is ``b`` itself.
    """
    for rec in recurrences:
        if not 0.0 <= rec.r < 1.0:
            raise ValueError(f"recurrence {rec.name}: r must be in [0, 1), got {rec.r}")
    size = block_size([rec.r for rec in recurrences])
    t = F.col(index_col)
    blk, pos = f"_{index_col}_blk", f"_{index_col}_pos"
    staged = df.select(
        "*",
        F.floor((t - 1) / size).alias(blk),
        ((t - 1) % size + 1).alias(pos),
        *[rec.b.alias(f"_b_{rec.name}") for rec in recurrences],
    )
    in_block = (
        Window.partitionBy(*partition_cols, blk)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    j = F.col(pos)
    local_cols = []
    for rec in recurrences:
        b = F.col(f"_b_{rec.name}")
        if rec.r == 0.0:
            local_cols.append(b.alias(f"_l_{rec.name}"))
        else:
            scaled = F.sum(b * F.pow(F.lit(rec.r), -j)).over(in_block)
            local_cols.append((F.pow(F.lit(rec.r), j) * scaled).alias(f"_l_{rec.name}"))
    staged = staged.select("*", *local_cols)

    before = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out_cols = []
    for rec in recurrences:
        local = F.col(f"_l_{rec.name}")
        if rec.r == 0.0:
            out_cols.append(local.alias(rec.name))
            continue
        ends = F.collect_list(F.when(j == size, local)).over(before)
        r_block = F.lit(rec.r**size)
        carry = F.aggregate(ends, F.lit(0.0), lambda acc, x: acc * r_block + x)
        out_cols.append((local + F.pow(F.lit(rec.r), j) * carry).alias(rec.name))
    staged = staged.select("*", *out_cols)
    temp = [blk, pos] + [f"_b_{r.name}" for r in recurrences] + [f"_l_{r.name}" for r in recurrences]
    return staged.drop(*temp)
