"""Splitting and hashing of whole Arrow text columns with numpy, for functions run in Spark tasks.

A block is a run of rows whose texts lie one after the other in one byte array. All positions
are byte offsets into that array. White space means the six ASCII characters space, tab, line
feed, vertical tab, form feed and carriage return; UTF-8 never uses their bytes inside another
character, so texts need no decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0x5851F42D4C957F2D
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


@dataclass
class Block:
    """Texts of the rows ``first`` .. ``first + len(self)`` of a batch. Row i's bytes are
    ``data[offsets[i]:offsets[i + 1]]``; NULL texts are empty."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a column in blocks of about ``limit`` bytes; a longer text is a block of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield Block(first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def look_up(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The entry of a table of 256 for each byte; without a check of bounds this takes half the time."""
    return table.take(data, mode="clip")


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, where a run also ends at the end of its row."""
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(inside)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each non-empty span, the same wherever the span stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(look_up(BYTE_VALUE, data) * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])


@dataclass
class Words:
    """The words of a block in order; row i holds the words ``bounds[i]`` .. ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(block: Block) -> Words:
    """Runs of characters other than white space."""
    starts, ends = spans(~look_up(SPACE, block.data), block.offsets)
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def word_hashes(block: Block, words: Words) -> np.ndarray:
    """Hashes of the words with A-Z in lower case."""
    return hash_spans(look_up(LOWER, block.data), words.starts, words.ends)


def hash_runs(items: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring items, in order; one for each run's first item."""
    n = len(items) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(BASE) + items[k : k + n]
    return mix(out)


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as the long values that Spark knows."""
    return values.view(np.int64)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Neighbouring values as one Arrow list for each row."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
