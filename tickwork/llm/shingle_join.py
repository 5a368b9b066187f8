"""Group texts whose sets of word shingles are nearly equal, exactly, without comparing all pairs.

Texts with the same set form one class, and only classes are compared. Two sets with Jaccard
similarity of at least ``percent`` differ in few shingles, and how to use that depends on
their size:

* **Small sets** list every subset that is left when as many shingles as a link may lack
  are taken out. Two small sets that link have one of these subsets in common.
* **Large sets** deal their shingles into parts by hash. When one of two sets that link fills
  more parts than a link can have differences, they agree in a whole part that is not empty.
  A set that fills fewer is dealt again, by another hash, until it does. An inverted list
  holds the sets with the same part.

The boundary lies where listing subsets starts to cost more than scanning lists. Sets just
below it do both, to meet their large partners.

Lists are not expanded into pairs. All members of a list are first compared with one, the member
of most lists, which joins up most of a group of near copies of any size; this is done ``STARS``
times with other members. Only those that are still in other components are then compared
with the rest of their list, behind bitmap tests that never reject a link and leave few other
pairs. Every accepted link is verified on the full sets.

Words are separated by ASCII white space, and A-Z count as lower case. A text with fewer
words than a shingle has them all as its only shingle. A text without words, or a null
one, has no shingles and links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from tickwork.llm.components import components
from tickwork.sources.store import run_folder, table_path, write_table

#: How many subsets may be listed for each part whose list would be scanned instead.
SUBSETS_PER_PART = 8

#: Sizes from one power of this down to the next are dealt into the same number of parts.
BAND = 1.4

#: Bits of a key. Keys that collide only bring in pairs that verification rejects.
KEY_BITS = 48

#: Words of 64 bits in the parity bitmap that sifts pairs first. Those it leaves meet a wider one.
BITMAP = 4

#: The least similarity that two sets can be linked at.
LEAST_PERCENT = 70

#: How often every list is compared through one member before all pairs that are left are compared.
STARS = 2

ODD = np.uint64(0x9E3779B97F4A7C15)


def scatter(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, without collisions."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingles(text: str, size: int) -> np.ndarray:
    """The sorted 64-bit hashes of the distinct shingles of ``size`` words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * ODD + codes[i : i + len(out)]
    return np.unique(scatter(out))


@dataclass(frozen=True)
class Threshold:
    """The sizes and counts that follow from linking at a Jaccard similarity of ``percent`` / 100."""

    percent: int

    def lacking(self, size: int) -> int:
        """How many of its shingles a set may have that a linked one lacks."""
        return size * (100 - self.percent) // 100

    def band(self, size: int) -> int:
        return int(np.log(size) / np.log(BAND) + 1e-9)

    def differences(self, band: int) -> int:
        """How many differences a link may have when its larger set lies in a band."""
        top = int(BAND ** (band + 1)) + 1
        return 2 * top * (100 - self.percent) // (100 + self.percent)

    @cache
    def parts(self, band: int) -> int:
        """So many parts that sets of a band, and smaller ones they link with, mostly fill more than the differences."""
        least, parts = BAND**band * self.percent / 100, self.differences(band) + 1
        while True:
            empty = parts * np.exp(-least / parts)
            if parts - empty - np.sqrt(empty) > self.differences(band) or parts > 4 * least:
                return parts
            parts += 1 + parts // 50

    def subsets(self, size: int) -> int:
        return sum(comb(size, k) for k in range(self.lacking(size) + 1))

    def boundary(self) -> int:
        """The largest size for which listing subsets is the cheaper way."""
        size = 1
        while self.subsets(size + 1) <= SUBSETS_PER_PART * self.parts(self.band(size + 1)):
            size += 1
        return size


def subset_keys(items: np.ndarray, lacking: int) -> np.ndarray:
    """A key for every subset that lacks up to so many items."""
    values = items.tolist()
    total = sum(values)
    sums = [total - sum(gone) - k for k in range(lacking + 1) for gone in combinations(values, k)]
    return scatter(np.array([(s + len(values)) % 2**64 for s in sums], np.uint64))


def part_keys(items: np.ndarray, band: int, parts: int, differences: int) -> np.ndarray:
    """A key for every filled part, of as many deals as it takes to fill more parts than ``differences``."""
    out, values, filled = [], scatter(items), 0
    while filled <= differences:
        deal = np.uint64(len(out) << 48 | band << 32)
        part = (scatter(items + deal) >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        held, starts = np.unique(part[order], return_index=True)
        out.append(scatter(np.add.reduceat(values[order], starts) + scatter(held + deal)))
        filled = len(held)
    return np.concatenate(out)


def keys(items: np.ndarray, link: Threshold, boundary: int) -> np.ndarray:
    """All keys of a set; two sets that link share at least one."""
    size, out = len(items), []
    if size == 0:
        return np.zeros(0, np.int64)
    if size <= boundary:
        out.append(subset_keys(items, link.lacking(size)))
    if size * 100 > boundary * link.percent:
        band = link.band(size)
        # The larger set of a link decides the band, and may lie in the next one.
        for b in {band, link.band(max(size, size * 100 // link.percent))}:
            out.append(part_keys(items, b, link.parts(b), link.differences(b)))
    return (np.concatenate(out) >> np.uint64(64 - KEY_BITS)).view(np.int64)


def bitmap(items: np.ndarray, words: int) -> np.ndarray:
    """One bit for each of 64 * ``words`` shares of the items: whether it holds an odd number."""
    counts = np.bincount((items >> np.uint64(40)).astype(np.intp) % (64 * words), minlength=64 * words)
    return np.packbits((counts % 2).astype(np.uint8)).view(np.int64)


def wide_bitmap(items: np.ndarray) -> np.ndarray:
    """A bitmap of at least two bits an item, so that it tells sets of any size apart."""
    return bitmap(items, max(BITMAP, 1 << (2 * len(items) // 64).bit_length()))


def signatures(documents: DataFrame, size: int, link: Threshold) -> DataFrame:
    """``doc_id``, the set's ``size``, its ``digest``, its parity bitmaps and its ``keys``."""
    boundary = link.boundary()
    kinds = [pa.int32(), pa.binary(), *[pa.list_(pa.int64())] * 3]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                items = shingles(text.as_py() or "", size)
                rows.append((
                    len(items), xxh3_128_digest(items.tobytes()), bitmap(items, BITMAP), wide_bitmap(items),
                    keys(items, link, boundary),
                ))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)]
            names = ["doc_id", "size", "digest", "bits", "wide_bits", "keys"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, size int, digest binary, bits array<long>, wide_bits array<long>, keys array<long>"
    )


def shingle_table(documents: DataFrame, size: int) -> DataFrame:
    """``id`` and the ``items`` of every document's set."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [shingles(text.as_py() or "", size).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(items, pa.list_(pa.int64()))], names=["id", "items"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "id long, items array<long>")


def may_link(link: Threshold, a: str, b: str, differences: Column | None = None) -> Column:
    """Whether sizes and differing bits of two sets allow a link; never false for one."""
    if differences is None:
        differences = sum(F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(BITMAP))
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    close = F.least(f"{a}.size", f"{b}.size") * 100 >= F.greatest(f"{a}.size", f"{b}.size") * link.percent
    return close & (differences * (100 + link.percent) <= sizes * (100 - link.percent))


def wide_differences(a: str, b: str) -> Column:
    """Differing bits of two wide bitmaps. One of twice the words is folded; sizes that link are never further apart."""
    a, b = F.col(a), F.col(b)
    half = lambda bits: (F.size(bits) / 2).cast("int")
    fold = lambda bits: F.zip_with(
        F.slice(bits, 1, half(bits)), F.slice(bits, half(bits) + 1, half(bits)), lambda x, y: x.bitwiseXOR(y)
    )
    x = F.when(F.size(a) > F.size(b), fold(a)).otherwise(a)
    y = F.when(F.size(b) > F.size(a), fold(b)).otherwise(b)
    return F.aggregate(F.zip_with(x, y, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, bits: n + bits)


def verified(
    pairs: DataFrame, signed: DataFrame, documents: DataFrame, size: int, link: Threshold, folder: str
) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets link; the wide bitmaps spare most others the comparison."""
    facts = signed.select(F.col("doc_id").alias("id"), F.struct("size", F.col("wide_bits").alias("bits")).alias("of"))
    pairs = pairs.join(facts.toDF("a", "x"), "a").join(facts.toDF("b", "y"), "b")
    pairs = pairs.where(may_link(link, "x", "y", wide_differences("x.bits", "y.bits"))).select("a", "b")
    pairs = write_table(pairs, table_path(folder, "pairs"))
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = write_table(shingle_table(documents.join(wanted, "doc_id", "left_semi"), size), table_path(folder, "sets"))
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return write_table(both.where(shared * 100 >= union * link.percent).select("a", "b"), table_path(folder, "links"))


def lists_apart(lists: DataFrame, joined: DataFrame) -> DataFrame:
    """The lists whose members do not all lie in one component yet, with each member's ``root`` and the list's ``main`` one."""
    lists = lists.select("key", "id", "lists").join(joined.toDF("id", "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    roots = lists.groupBy("key").agg(
        F.min("root").alias("least"), F.max("root").alias("most"), F.max_by("root", F.struct("lists", "id")).alias("main")
    )
    return lists.join(roots.where("least != most").select("key", "main"), "key")


def pairs_apart(members: DataFrame, link: Threshold) -> DataFrame:
    """Pairs ``a``, ``b`` of members of one list that lie in different components and may link."""
    x, y = members.where("root != main").alias("l"), members.alias("r")
    once = (F.col("r.root") == F.col("r.main")) | (F.col("l.id") < F.col("r.id"))
    apart = (F.col("l.key") == F.col("r.key")) & (F.col("l.root") != F.col("r.root")) & once
    # The narrow bitmaps are quick to compare and leave few pairs for the wide ones.
    close = may_link(link, "l.of", "r.of") & may_link(link, "l.of", "r.of", wide_differences("l.of.wide_bits", "r.of.wide_bits"))
    return x.join(y, apart & close).select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"))


def near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    ``doc_id`` must be a whole number. Texts under the same one count as linked. ``percent`` is at
    least ``LEAST_PERCENT``: further apart, sets can differ in more parts than the smaller one fills.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must lie between {LEAST_PERCENT} and 100, not {percent}")
    link, folder = Threshold(percent), run_folder(documents, "near_copies")
    signed = write_table(signatures(documents, size, link), table_path(folder, "signatures"))
    # What a common value is joined with is written first: only then can Spark split the rows of one value over tasks.
    copied = signed.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("texts"))
    copied = write_table(copied.where("texts > 1").select("digest", "id"), table_path(folder, "copied"))
    class_of = signed.select("doc_id", "size", F.when(F.col("size") > 0, F.col("digest")).alias("digest"))
    class_of = class_of.join(copied, "digest", "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("id", "doc_id")).alias("id")
    )
    class_of = write_table(class_of, table_path(folder, "classes"))
    facts = signed.select(F.col("doc_id").alias("id"), F.struct("size", "bits").alias("of"))

    # Most keys belong to one document. The lists of the others are kept, as lists of classes.
    entries = signed.select("doc_id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1").select("key")
    shared = write_table(shared, table_path(folder, "keys"))
    lists = entries.join(shared, "key").join(class_of.select("doc_id", "id"), "doc_id").select("key", "id").distinct()
    lists = write_table(lists, table_path(folder, "shared"))
    lists = lists.withColumn("lists", F.count(F.lit(1)).over(Window.partitionBy("id")))
    lists = write_table(lists, table_path(folder, "lists"))

    joined = None
    for turn in range(STARS):
        at = table_path(folder, f"star-{turn}")
        heads = lists.groupBy("key").agg(F.max_by("id", F.struct("lists", "id")).alias("head"))
        heads = write_table(heads, table_path(at, "heads"))
        lists = write_table(lists.select("key", "id", "lists").join(heads, "key").where("id != head"), table_path(at, "lists"))
        spokes = lists.select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct()
        spokes = spokes.join(facts.toDF("a", "x"), "a").join(facts.toDF("b", "y"), "b").where(may_link(link, "x", "y"))
        links = verified(spokes.select("a", "b"), signed, documents, size, link, table_path(at, "spokes"))
        joined = components(links if joined is None else links.unionByName(joined.toDF("a", "b")), table_path(at, "joined"))
        lists = write_table(lists_apart(lists, joined), table_path(at, "apart"))
        if lists.isEmpty():
            break

    members = lists.join(signed.select(F.col("doc_id").alias("id"), F.struct("size", "bits", "wide_bits").alias("of")), "id")
    rest = pairs_apart(write_table(members, table_path(folder, "members")), link).distinct()
    more = verified(rest, signed, documents, size, link, table_path(folder, "rest"))
    if not more.isEmpty():
        joined = components(joined.toDF("a", "b").unionByName(more), table_path(folder, "rejoined"))

    return class_of.join(joined.toDF("id", "root"), "id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("root", "id", "doc_id").alias("component_id")
    )
