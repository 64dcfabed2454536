"""Fingerprints of whole texts by context-triggered piecewise hashing.

A rolling hash over the last eight bytes cuts a text into chunks wherever its lowest
``level`` bits are zero. A cut depends only on the bytes just before it, so an edit changes
the chunks around it and leaves the others alone. A stretch without a cut, as in a text that
repeats one word, is cut at a fixed length. Each chunk adds a symbol of 12 bits to the
signature. The level follows from the text's length, so that about ``CHUNKS`` chunks or half
as many are to be expected, and a fingerprint holds the signatures of that level and the
next: ``level:signature:signature``. Texts that repeat themselves may give many more chunks;
beyond ``MOST_CHUNKS`` a higher level is taken.

Two fingerprints are compared at a level they share. Their likeness is 1 less the edit
distance (symbols inserted or deleted) between the signatures as a share of their lengths;
0 if they share no level. Equal texts have equal fingerprints and likeness 1. Nulls count
as empty texts, whose fingerprint is ``0::``.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNKS = 64
MOST_CHUNKS = 1024
#: A chunk is at most so many times as long as the average.
LONGEST = 4
#: One fixed pseudo-random number for each byte: the middle bits of its successive multiples of a large odd constant.
BYTE_HASHES = (((np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ** np.uint64(3)) >> np.uint64(24)).astype(np.uint32)


def _rolling(data: np.ndarray) -> np.ndarray:
    """At each byte, a hash of it and the seven before it, found by doubling the window three times."""
    h = BYTE_HASHES[data]
    for width in (1, 2, 4):
        turned = h[:-width] << np.uint32(width) | h[:-width] >> np.uint32(32 - width)
        h = h.copy()
        h[width:] ^= turned
    return h * np.uint32(0x85EBCA6B) ^ h >> np.uint32(15)


def _signature(hashes: np.ndarray, zeros: np.ndarray, level: int) -> str:
    starts = np.flatnonzero(zeros >= level) + 1
    starts = np.concatenate([[0], starts[starts < len(hashes)]])
    longest = LONGEST << level
    gaps = np.flatnonzero(np.diff(np.append(starts, len(hashes))) > longest)
    more = [np.arange(starts[i] + longest, [*starts[i + 1 : i + 2], len(hashes)][0], longest) for i in gaps]
    starts = np.sort(np.concatenate([starts, *more]))
    sums = np.add.reduceat(hashes * np.uint32(0xC2B2AE35) ^ hashes >> np.uint32(13), starts, dtype=np.uint32)
    symbols = (sums * np.uint32(0x9E3779B1) >> np.uint32(20)).tolist()
    return base64.b64encode(b"".join((a << 12 | b).to_bytes(3, "big") for a, b in zip(symbols[::2], [*symbols[1::2], 0]))).decode()[: 2 * len(symbols)]


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return "0::"
    hashes = _rolling(data)
    zeros = np.bitwise_count((hashes & (~hashes + np.uint32(1))) - np.uint32(1))  # lowest zero bits
    cuts = np.cumsum(np.bincount(zeros, minlength=34)[::-1])[::-1]  # by level, the number of cuts
    level = max((len(data) // CHUNKS).bit_length(), int(np.argmax(cuts < MOST_CHUNKS)))
    return f"{level}:{_signature(hashes, zeros, level)}:{_signature(hashes, zeros, level + 1)}"


def _common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, a row of the table at a time as the bits of one number."""
    where: dict[str, int] = {}
    for i, symbol in enumerate(a):
        where[symbol] = where.get(symbol, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for symbol in b:
        match = row & where.get(symbol, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def likeness(first: str, second: str) -> float:
    """How alike the texts of two fingerprints are, from 0 to 1."""
    if first == second:
        return 1.0
    (i, *a), (j, *b) = first.split(":"), second.split(":")
    best = 0.0
    for p, left in enumerate(a):
        for q, right in enumerate(b):
            if int(i) + p == int(j) + q and left and right:
                x, y = ([s[k : k + 2] for k in range(0, len(s), 2)] for s in (left, right))
                best = max(best, 2 * _common(x, y) / (len(x) + len(y)))
    return best


def fingerprint_column(text: Column | str) -> Column:
    """A column with the fingerprint of each whole text."""

    @F.arrow_udf("string")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t) for t in texts.to_pylist()], pa.string())

    return column(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def likeness_column(first: Column | str, second: Column | str) -> Column:
    """A column with the likeness of two fingerprint columns."""

    @F.arrow_udf("double")
    def column(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return column(first, second)
