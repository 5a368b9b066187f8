"""Mix the sources of a corpus to target weights.

**Weights.** A source with token share ``s`` gets weight ``s ** exponent``, normalised. At 1
the corpus stays as it is; towards 0 small sources gain. The exponent is bisected until the
weights meet a limit on repetition or a target entropy.

**Realisation.** The largest source is read once, and the others as often as their weight
asks. Nothing is dropped. A source that is due 1.7 times is read once in full, then again
until its token budget is spent. Documents are dealt into blocks by hash, each pass visits
the blocks in an order of its own, and the last pass stops at a boundary: a block and a
document in it. One row a source holds that boundary, so no text is shuffled and a
dominant source is never gathered in one task.

``position`` (0 to 1) orders the mixed stream: sorted by it, every stretch holds the sources
in about their weights. A null source is one of its own, named by the empty string. A
source without words is read once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwork.sources.store import run_folder, table_path, write_table

#: Documents in a block, about; blocks are also what one task sorts.
BLOCK_ROWS = 20_000

#: Exponents tried at once, and how often the interval is narrowed to one part in as many.
TRIED, ROUNDS = 16, 4


def find_exponent(shares: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent whose weights meet the limit; ``shares`` has one ``share`` a source.

    ``max_repeats`` bounds how often the smallest source is read for one reading of the
    largest: the smallest exponent within it is taken. ``entropy`` (in nats) is reached by
    the largest exponent whose weights are at least as even.
    """
    low, high, share = 0.0, 1.0, F.col("share")
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / TRIED for i in range(TRIED + 1)]
        row = shares.where(share > 0).agg(
            F.max(share).alias("most"), F.min(share).alias("least"),
            F.array([F.sum(share ** F.lit(a)) for a in tried]).alias("total"),
            F.array([F.sum(share ** F.lit(a) * F.ln(share)) for a in tried]).alias("logs"),
        ).first()
        if row.most is None:
            return 1.0
        if max_repeats is not None:
            small = [(row.most / row.least) ** (1 - a) > max_repeats for a in tried]
        else:
            small = [math.log(z) - a * e / z >= entropy for a, z, e in zip(tried, row.total, row.logs)]
        last = max((i for i, is_small in enumerate(small) if is_small), default=0)
        low, high = tried[last], tried[min(last + 1, TRIED)]
    return high if max_repeats is not None else low


def _uniform(*columns: Column) -> Column:
    """A number from 0 to below 1 that the columns decide."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def mix(
    documents: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None, seed: int = 0
) -> DataFrame:
    """The mixed stream, one row for each reading of a document.

    Returns ``doc_id``, ``source``, ``tokens`` (words), ``epoch`` (from 0), ``block``,
    ``position`` and the input row as the struct ``document``.
    """
    count = max(1, -(-documents.count() // BLOCK_ROWS))
    rows = documents.select(
        "doc_id", F.struct("*").alias("document"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(count)).alias("block"),
    )
    folder = run_folder(documents, "mixing")
    blocks = write_table(
        rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), table_path(folder, "blocks")
    )
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("total"))
    corpus = totals.agg(F.sum("total").alias("corpus"), F.max("total").alias("largest"))
    shares = totals.crossJoin(F.broadcast(corpus)).select("source", "total", "largest", (F.col("total") / F.col("corpus")).alias("share"))
    exponent = find_exponent(shares, max_repeats, entropy)

    # (largest / total) ** (1 - exponent) readings give the weights, and one to the largest source.
    due = F.when(F.col("total") > 0, (F.col("largest") / F.col("total")) ** F.lit(1 - exponent)).otherwise(F.lit(1.0))
    plan = shares.select("source", due.alias("due")).select(
        "source", "due", F.floor("due").alias("full"), (F.col("due") - F.floor("due")).alias("part")
    )
    order = _uniform("source", "block", "epoch", F.lit(seed))
    visited = Window.partitionBy("source").orderBy("order", "block")
    ends = (
        blocks.join(plan, "source").withColumn("epoch", F.col("full")).withColumn("order", order)
        .withColumn("before", F.sum("tokens").over(visited) - F.col("tokens"))
        .withColumn("budget", F.col("part") * F.sum("tokens").over(Window.partitionBy("source")) - F.col("before"))
        .where((F.col("budget") > 0) & (F.col("budget") <= F.col("tokens")))
        .select("source", "block", "budget", F.col("order").alias("end_order"))
    )
    turn = _uniform("doc_id", F.lit(seed + 1))
    read = Window.partitionBy("source").orderBy("turn", "doc_id")  # one block a source
    stops = (
        rows.select("doc_id", "source", "block", "tokens").join(F.broadcast(ends), ["source", "block"])
        .withColumn("turn", turn).withColumn("read", F.sum("tokens").over(read))
        .where(F.col("read") <= F.col("budget")).groupBy("source").agg(F.max("turn").alias("end_turn"))
    )
    plan = plan.join(ends.drop("block", "budget"), "source", "left").join(stops, "source", "left")
    plan = write_table(plan.coalesce(1), table_path(folder, "plan"))

    again = rows.join(plan, "source").withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("full"))))
    again = again.withColumn("order", order).withColumn("turn", turn)
    last = F.col("epoch") == F.col("full")
    place = F.pmod(F.col("order") + F.col("turn") / count, F.lit(1.0)) * F.when(last, F.col("part")).otherwise(1.0)
    inside = (F.col("order") < F.col("end_order")) | (
        (F.col("order") == F.col("end_order")) & (F.col("turn") <= F.col("end_turn"))
    )
    return again.where((F.col("epoch") < F.col("full")) | F.coalesce(inside, F.lit(False))).select(
        "doc_id", "source", "tokens", F.col("epoch").cast("int").alias("epoch"), "block",
        ((F.col("epoch") + place) / F.col("due")).alias("position"), "document",
    )
