"""Exact duplicates by sorting the texts themselves.

Texts are equal when they are identical after lower-casing A-Z. They are range-partitioned
by sampled splitters and sorted, so that equal texts are neighbours, and neighbours are
compared in full: digests help to order texts, but never make them equal.

One text may be a large share of a corpus, and equal texts cannot be split between ranges.
Texts that reach ``HOT_SHARE`` of the rows are therefore found first, by counting digests.
There are at most ``1 / HOT_SHARE`` of them. Their copies are grouped by full text with
partial aggregation, so each task sends one row a text, and never enter the sort.

A null text counts as empty. One row of each group is kept, also where a ``doc_id`` is repeated
or null: known ids come first, then rows under one id by their content or, for common texts, by a
number written with them. Choosing by position alone could pick another row when a task is run again.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwork.sources.store import run_folder, table_path, write_table

#: Share of all rows from which a text is kept out of the sort.
HOT_SHARE = 0.001

#: Characters at the start of a text that order it; texts that share them are ordered by digest.
HEAD_CHARS = 24


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def hot_digests(documents: DataFrame, digest: Column) -> list[int]:
    """Digests of the texts that reach ``HOT_SHARE`` of the rows; fewer than ``1 / HOT_SHARE``."""
    least = max(2, int(documents.count() * HOT_SHARE) + 1)
    counts = documents.groupBy(digest.alias("digest")).count()
    return [row.digest for row in counts.where(F.col("count") >= least).collect()]


def copies(documents: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Every row of ``documents`` with its group of equal texts.

    Returns ``doc_id``, ``keep_id`` (the smallest ``doc_id`` of the group, or the largest),
    ``group_size``, ``kept``, which is true for one row of the group, ``text_sha256`` of the
    normalised text, and the whole input row as the struct ``document``.
    """
    choose = F.max if keep_largest else F.min
    digest = F.xxhash64(F.lower(F.coalesce("text", F.lit(""))))  # equal texts share it
    hot = hot_digests(documents, digest)
    rows = documents.select("doc_id", F.struct("*").alias("document"), digest.isin(hot).alias("hot"))
    body = normalised(F.col("document.text"))

    # The head and a digest place a text, so splitters stay short; only whole texts make it equal.
    place = F.substring(body, 1, HEAD_CHARS), F.xxhash64(body)
    ranged = rows.where(~F.col("hot")).repartitionByRange(*place).withColumn("body", body)
    by_id = F.desc_nulls_last("doc_id") if keep_largest else F.asc_nulls_last("doc_id")
    content = F.xxhash64("document.text", F.to_json(F.col("document").dropFields("text")))
    equal = Window.partitionBy(F.substring("body", 1, HEAD_CHARS), F.xxhash64("body"), "body").orderBy(by_id, content)
    group = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grouped = ranged.select(
        "doc_id", "document", F.sha2("body", 256).alias("text_sha256"),
        choose("doc_id").over(group).alias("keep_id"), F.count(F.lit(1)).over(group).alias("group_size"),
        (F.row_number().over(equal) == 1).alias("kept"),
    )
    if hot:
        common = rows.where("hot").select("doc_id", "document", F.monotonically_increasing_id().alias("row"))
        common = write_table(common, table_path(run_folder(documents, "exact_copies"), "common"))
        rank = F.col("doc_id").isNotNull() if keep_largest else F.col("doc_id").isNull()
        first = choose(F.struct(rank.alias("rank"), "doc_id", "row"))
        groups = common.groupBy(body.alias("body")).agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
        groups = groups.select(
            F.sha2("body", 256).alias("text_sha256"), F.col("first.doc_id").alias("keep_id"), "group_size",
            F.col("first.row").alias("keep_row"),
        )
        common = common.select("doc_id", "document", "row", F.sha2(body, 256).alias("text_sha256"))
        common = common.join(F.broadcast(groups), "text_sha256").withColumn("kept", F.col("row") == F.col("keep_row"))
        grouped = grouped.unionByName(common.drop("row", "keep_row"))
    return grouped.select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "document")
