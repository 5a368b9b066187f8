"""Fingerprints of texts from prefix polynomial hashes.

The bytes of a text are read as the coefficients of a polynomial, and an array keeps the
value of every prefix modulo a prime. The hash of any span then follows from two entries,
so two spans are compared without reading them, and the longest common extension of two
places is found by binary search over span lengths.

A **fingerprint** is a thinned copy of these arrays. It holds the length of the text and
hashes of its prefixes and suffixes at up to ``POINTS`` lengths, multiples of a power of two,
so that texts of different lengths share points. The difference of two neighbouring points
belongs to the block between them, so two fingerprints tell which blocks agree at equal
distances from the front or from the back, also between and after edits. Their ``likeness`` is
what these blocks cover, as a share of the longer text. A part that moved against both ends does
not count, as the points no longer fall on the same bytes.

Equal texts have equal fingerprints and likeness 1. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A prime below 2**31, so that products fit 64 bits, and the place where polynomials are taken.
PRIME, BASE = 2_147_483_629, 1_000_003

#: Prefixes, and suffixes, in a fingerprint at most. Likeness is exact to about one part in half as many.
POINTS = 64


def powers(count: int, _kept: list[np.ndarray] = [np.ones(1, np.uint64)]) -> np.ndarray:
    """The first powers of ``BASE``; a worker keeps the longest array it has made."""
    known = _kept[0]
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(BASE, len(known), PRIME)) % np.uint64(PRIME)])
    _kept[0] = known
    return known[:count]


class PrefixHashes:
    """Answers questions about spans of a text from the hashes of its prefixes."""

    def __init__(self, data: bytes):
        terms = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * powers(len(data)) % np.uint64(PRIME)
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(PRIME)])

    def __len__(self) -> int:
        return len(self.prefix) - 1

    def span(self, start: int, end: int) -> int:
        """The hash of a span, which does not depend on where it stands."""
        value = int(self.prefix[end]) - int(self.prefix[start])
        return value * pow(BASE, -start, PRIME) % PRIME

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many bytes agree from the two places on."""
        most = min(len(self) - start, len(other) - other_start)
        return agreement(
            most, lambda n: self.span(start, start + n) == other.span(other_start, other_start + n)
        )


def agreement(most: int, agrees: Callable[[int], bool]) -> int:
    """The largest length up to ``most`` that agrees; shorter ones then agree as well."""
    low, high = 0, most
    while low < high:
        middle = (low + high + 1) // 2
        if agrees(middle):
            low = middle
        else:
            high = middle - 1
    return low


def step_of(size: int) -> int:
    """The distance between the points of a text: the least power of two that leaves ``POINTS`` at most."""
    return 1 << max(0, (max(size, 1) - 1) // POINTS).bit_length()


def fingerprint(text: str) -> str:
    """``length:prefixes:suffixes``, eight hexadecimal digits for each hash; whole text last."""
    data = text.encode("utf-8", "replace")
    hashes, step = PrefixHashes(data), step_of(len(data))
    lengths = np.arange(step, len(data) + 1, step)
    front = hashes.prefix[lengths].astype(">u4").tobytes().hex()
    # A suffix is hashed from the end of the text backwards, so that its place does not matter.
    reverse = PrefixHashes(data[::-1])
    back = reverse.prefix[lengths].astype(">u4").tobytes().hex()
    return f"{len(data)}:{front}:{back}:{int(hashes.prefix[-1]):08x}{int(reverse.prefix[-1]):08x}"


def blocks(hashes: str, every: int, count: int) -> np.ndarray:
    """What each of the first ``count`` blocks adds to the hash; a block spans ``every`` points."""
    points = np.frombuffer(bytes.fromhex(hashes), ">u4").astype(np.int64)[every - 1 :: every][:count]
    return np.diff(points, prepend=0) % PRIME


def covered(size: int, step: int, front: np.ndarray, back: np.ndarray) -> int:
    """How many bytes lie in the marked blocks, of which some are counted from the front and some from the back."""
    # A block from the back lies across two from the front, with this many bytes in the later one.
    later, whole = size % step, size // step
    marked = np.zeros(whole + 1, bool)
    marked[: len(front)] = front
    at = whole - 1 - np.flatnonzero(back)
    twice = (step - later) * marked[at].sum() + later * marked[at + 1].sum()
    return int(step * (front.sum() + back.sum()) - twice)


def likeness(left: str, right: str) -> float:
    """The share of the longer text that agrees at equal distances from the front or the back (0 to 1)."""
    if left == right:
        return 1.0
    (size, *ends), (other_size, *other_ends) = left.split(":")[:3], right.split(":")[:3]
    sizes = int(size), int(other_size)
    steps = [step_of(n) for n in sizes]
    step = max(steps)
    count = min(sizes) // step
    front, back = (
        blocks(a, step // steps[0], count) == blocks(b, step // steps[1], count) for a, b in zip(ends, other_ends)
    )
    return min(covered(n, step, front, back) for n in sizes) / max(*sizes, 1)


@F.pandas_udf(T.StringType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint).astype(object)


@F.pandas_udf(T.DoubleType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([likeness(a, b) for a, b in zip(left, right)], dtype=float)


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of a text column."""
    return _fingerprints(F.coalesce(text, F.lit("")))


def likeness_of(left: Column, right: Column) -> Column:
    """How alike two texts are, from their fingerprints alone."""
    return _likeness(left, right)
