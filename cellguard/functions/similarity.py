"""String similarity: the indel ratio ``200 * LCS(a, b) / (len(a) + len(b))``.

LCS is the length of the longest common subsequence.  Spark has no LCS
function, so it is computed in an Arrow-batched pandas UDF with the
bit-parallel algorithm of Allison and Dix (1986) as refined by Crochemore et
al. (2001): one machine-word-style update per character of ``a``, using
Python integers as bit vectors of any length.  :func:`similar_pairs` runs the
same updates on arrays, for many pairs at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of ``a`` and ``b``."""
    if len(a) < len(b):
        a, b = b, a
    m = len(b)
    if m == 0:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << m) - 1
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return m - v.bit_count()


def lcs_udf(a: str | Column, b: str | Column) -> Column:
    """:func:`lcs_length` of two columns."""
    # Made anew for each use: a used one holds on to the session, and tasks receive this module whole.
    @F.pandas_udf(IntegerType())
    def lcs(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([lcs_length(s, t) for s, t in zip(x, y)], dtype="int32")

    return lcs(a, b)


def threshold_fraction(threshold: float) -> tuple[int, int]:
    """The threshold as an exact fraction ``p / q`` (92 -> (92, 1))."""
    f = Fraction(str(threshold))
    return f.numerator, f.denominator


_WORD = 64  # keys up to this length are compared by machine words


class NameKeys:
    """Keys in order of length, with their signatures and what the bit-parallel LCS needs of them."""

    def __init__(self, keys: list[str]):
        lengths = np.fromiter(map(len, keys), np.int64, len(keys))
        self.order = np.argsort(lengths, kind="stable")
        self.keys = [keys[i] for i in self.order]
        self.lengths = lengths[self.order]

    @cached_property
    def signatures(self) -> np.ndarray:
        """Two 64-bit numbers per key that say how often it holds each letter and digit, up to four times.

        A character occurring ``n`` times sets ``min(n, 4)`` of its four bits, so inserting or
        deleting one character changes at most one bit of the signature.  Digits share places.
        """
        letters, digits = self.counts[:, 1:27], self.counts[:, 48:58]
        places = np.concatenate([letters, digits[:, ::2] + digits[:, 1::2]], axis=1)
        bits = (np.uint64(1) << np.minimum(places, 4).astype(np.uint64)) - np.uint64(1)
        out = np.zeros((len(self.keys), 2), np.uint64)
        for i in range(bits.shape[1]):
            out[:, i // 16] |= bits[:, i] << np.uint64(4 * (i % 16))
        return out

    @cached_property
    def counts(self) -> np.ndarray:
        """How often each key holds each of 64 characters; others count as one of these."""
        flat = np.frombuffer("".join(self.keys).encode("utf-32-le", "surrogatepass"), "<u4")
        cell = np.repeat(np.arange(len(self.keys)) * 64, self.lengths) + (flat & 63)
        return np.bincount(cell, minlength=64 * len(self.keys)).reshape(-1, 64).astype(np.int32)

    @cached_property
    def characters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per key the places of its characters, the bits where each place occurs, and whether this is exact.

        The 64 characters from space to underscore have places of their own.  A key with any other
        character is marked, because it may seem to share more than it does.
        """
        fits = int(np.searchsorted(self.lengths, _WORD, side="right"))
        lengths = self.lengths[:fits]
        flat = np.frombuffer("".join(self.keys[:fits]).encode("utf-32-le", "surrogatepass"), "<u4")
        row = np.repeat(np.arange(fits), lengths)
        at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        places = np.full((fits, _WORD), 64, np.uint8)  # the last place occurs in no key
        places[row, at] = flat & 63
        masks = np.zeros((fits, 65), np.uint64)
        np.bitwise_or.at(masks, (row, places[row, at]), np.uint64(1) << at.astype(np.uint64))
        exact = np.ones(fits, bool)
        exact[row[(flat < 32) | (flat >= 96)]] = False
        return places, masks, exact


def _lcs_lengths(a: NameKeys, i: np.ndarray, b: NameKeys, j: np.ndarray) -> np.ndarray:
    """LCS lengths of the pairs ``a[i], b[j]``."""
    out = np.zeros(len(i), np.int64)
    exact = np.zeros(len(i), bool)
    short = (a.lengths[i] <= _WORD) & (b.lengths[j] <= _WORD) & (b.lengths[j] > 0)
    if short.any():
        x, y = i[short], j[short]
        (places, _, exact_a), (_, masks, exact_b) = a.characters, b.characters
        full = np.uint64(0xFFFFFFFFFFFFFFFF) >> (_WORD - b.lengths[y]).astype(np.uint64)
        v = full.copy()
        for k in range(a.lengths[x].max()):
            u = v & masks[y, places[x, k]]
            v = (v + u) | (v - u)
        out[short] = b.lengths[y] - np.bitwise_count(v & full)
        exact[short] = exact_a[x] & exact_b[y]
    for at in np.flatnonzero(~exact):
        out[at] = lcs_length(a.keys[i[at]], b.keys[j[at]])
    return out


def similar_pairs(a: NameKeys, b: NameKeys, threshold: float, length_gap: int,
                  cells: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All matching pairs of two sets of keys, or of one with itself: places in ``a`` and ``b``, and the LCS.

    A match needs ``200 * LCS >= t * L`` for a pair of total length ``L``, so its indel distance
    ``L - 2 * LCS`` is at most ``(100 - t) * L / 100``.  Signatures never differ in more bits than
    that, and comparing them takes a few nanoseconds a pair; about ``cells`` pairs are compared at a
    time.  What they leave is told by full counts of characters, then by the LCS.
    """
    p, q = threshold_fraction(threshold)
    most = lambda total: np.minimum(total * (100 * q - p) // (100 * q), 255).astype(np.uint8)
    ones = np.ascontiguousarray(b.signatures[:, 0])
    top = 0
    while top < len(a.lengths):
        # Lengths ascend, so the partners of neighbouring keys are a stretch of b.
        start = top if a is b else int(np.searchsorted(b.lengths, a.lengths[top] - length_gap))
        width = int(np.searchsorted(b.lengths, a.lengths[top] + length_gap, side="right")) - start
        end = len(a.lengths)
        if end * len(b.lengths) > cells:
            end = min(top + max(1, cells // max(1, width)), int(np.searchsorted(a.lengths, a.lengths[top], side="right")))
        stop = int(np.searchsorted(b.lengths, a.lengths[end - 1] + length_gap, side="right"))
        apart = np.bitwise_count(a.signatures[top:end, :1] ^ ones[start:stop])
        hits = np.flatnonzero(apart <= most(b.lengths[start:stop] + a.lengths[end - 1]))
        i, j = np.divmod(hits, max(1, stop - start))
        i, j = i + top, j + start
        total = a.lengths[i] + b.lengths[j]
        near = apart.ravel()[hits] + np.bitwise_count(a.signatures[i, 1] ^ b.signatures[j, 1]) <= most(total)
        near &= np.abs(a.lengths[i] - b.lengths[j]) <= length_gap
        if a is b:
            near &= i < j
        i, j, total = i[near], j[near], total[near]
        near = np.abs(a.counts[i] - b.counts[j]).sum(axis=1) <= most(total)
        i, j, total = i[near], j[near], total[near]
        if len(i):
            lcs = _lcs_lengths(a, i, b, j)
            match = lcs * (200 * q) >= total * p
            yield a.order[i[match]], b.order[j[match]], lcs[match]
        top = end


def score(lcs: Column, total_len: Column) -> Column:
    """``200 * LCS / L`` rounded half up to two decimals, exactly."""
    units = F.floor((lcs.cast("long") * 40000 + total_len) / (total_len.cast("long") * 2))
    return (units / 100).cast("double")
