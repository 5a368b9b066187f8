"""Merging bar versions per (symbol, date) under the two conflict policies.

Both policies are one aggregation over the union of stored and delivered rows,
keyed by (symbol, date): no join, one shuffle, and the partial aggregate
collapses many re-deliveries of a day before the shuffle.

* keep last: the newest delivery in delivery order wins, else the stored bar;
* keep first: the stored bar wins, else the oldest delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwork.schema import BAR_COLUMNS

STORED, LANDED = "stored", "landed"


def _value() -> Column:
    return F.struct("open", "high", "low", "close", "volume", "source")


def _tagged(stored: DataFrame, delivered: DataFrame, order_cols: list[str]) -> DataFrame:
    """Union of both sides with a (priority, order...) key: stored 0, delivered 1."""
    nulls = [F.lit(None).cast(delivered.schema[c].dataType).alias(c) for c in order_cols]
    left = stored.select(*BAR_COLUMNS, F.lit(STORED).alias("source"), F.lit(0).alias("_priority"), *nulls)
    right = delivered.select(*BAR_COLUMNS, F.lit(LANDED).alias("source"), F.lit(1).alias("_priority"), *order_cols)
    return left.unionByName(right)


def _order_key(order_cols: list[str]) -> Column:
    return F.struct(F.col("_priority"), *[F.col(c) for c in order_cols])


def merge_bars(stored: DataFrame, delivered: DataFrame, order_cols: list[str], keep: str) -> DataFrame:
    """One row per (symbol, date) on either side, with a ``source`` column.

    ``order_cols`` orders the delivered rows (oldest first); ``keep`` is
    ``"last"`` or ``"first"``.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    pick = F.max_by if keep == "last" else F.min_by
    return (
        _tagged(stored, delivered, order_cols)
        .groupBy("symbol", "date")
        .agg(pick(_value(), _order_key(order_cols)).alias("_bar"))
        .select("symbol", "date", "_bar.*")
    )


def merge_keep_last(stored: DataFrame, typed_landed: DataFrame) -> DataFrame:
    return merge_bars(stored, typed_landed, ["landed_at", "batch_id", "seq"], "last")


def merge_keep_first(stored: DataFrame, typed_landed: DataFrame) -> DataFrame:
    return merge_bars(stored, typed_landed, ["landed_at", "batch_id", "seq"], "first")


def merge_conflicts(stored: DataFrame, typed_landed: DataFrame) -> DataFrame:
    """Days with at least two distinct versions among the stored bar and deliveries.

    A version is (open, high, low, close, volume), null equal to null. Also
    reports how many deliveries there were and the close each policy keeps.
    """
    order_cols = ["landed_at", "batch_id", "seq"]
    version = F.struct("open", "high", "low", "close", "volume")
    key = _order_key(order_cols)
    return (
        _tagged(stored, typed_landed, order_cols)
        .groupBy("symbol", "date")
        .agg(
            F.count_distinct(version).alias("versions"),
            F.sum(F.col("_priority")).cast("bigint").alias("deliveries"),
            F.min_by(F.col("close"), key).alias("first_close"),
            F.max_by(F.col("close"), key).alias("last_close"),
        )
        .where(F.col("versions") >= 2)
    )


def vendor_price_check(deliveries: DataFrame, frames: DataFrame, responses: DataFrame) -> DataFrame:
    """Closes that at least two of the three vendor feeds give for a (symbol, date), and their spread.

    A feed's close is that of its newest row with one. All feeds go through one
    aggregate that combines map-side; ``deliveries`` may hold copies.
    """
    feeds = {
        "delivery_close": (deliveries, ["landed_at", "batch_id", "seq"]),
        "frame_close": (frames, ["download_id"]),
        "response_close": (responses, ["fetched_at", "response_id"]),
    }
    rows = None
    for name, (feed, order) in feeds.items():
        priced = feed.where(F.col("close").isNotNull() & ~F.isnan("close"))
        bar = priced.select("symbol", "date", F.struct(F.struct(*order).alias("age"), "close").alias(name))
        rows = bar if rows is None else rows.unionByName(bar, allowMissingColumns=True)
    newest = rows.groupBy("symbol", "date").agg(*[F.max_by(f"{n}.close", f"{n}.age").alias(n) for n in feeds])
    present = sum(F.col(n).isNotNull().cast("int") for n in feeds)
    return newest.where(present >= 2).withColumn("spread", F.greatest(*feeds) - F.least(*feeds))
