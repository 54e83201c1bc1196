"""Vectorised reading of text columns inside Arrow tasks: words, hashes, features.

Texts stay UTF-8 bytes.  One Arrow batch is cut into chunks of bounded size, so the
numpy arrays of a task stay small whatever the batch; a single longer text forms a
chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000

# White space that ends a word: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = b" \t\n\v\f\r"

_PRIME = 0x100000001B3
_INVERSE = pow(_PRIME, -1, 1 << 64)


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts in ``column`` take about ``limit`` bytes, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column).fill_null(""))
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and where each text begins (one more for the end); null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


class Words(NamedTuple):
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte behind each word
    rows: np.ndarray  # number of the first word of each text, one more for the end


def _lookup(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


SPACES = _lookup(WHITE_SPACE)
# Everything in ASCII but letters and digits; bytes of longer characters count as letters.
NOT_LETTERS = _lookup(bytes(c for c in range(128) if not chr(c).isalnum()))
# The same, but digits also end a word.
NOT_ALPHABETIC = _lookup(bytes(c for c in range(128) if not chr(c).isalpha()))


def words(raw: np.ndarray, bounds: np.ndarray, between: np.ndarray = SPACES) -> Words:
    """Words of every text: runs of bytes outside ``between``; no word reaches over two texts."""
    inside = ~between[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[edges] = inside[edges]
    last[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds))


def lower(raw: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and Latin-1 letters in UTF-8 bytes."""
    out = np.where((raw >= 65) & (raw <= 90), raw + 32, raw)
    accented = np.zeros(len(raw), bool)
    accented[1:] = raw[:-1] == 0xC3
    accented &= (raw >= 0x80) & (raw <= 0x9E) & (raw != 0x97)
    out[accented] += 32
    return out


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Hasher:
    """64-bit hashes of byte ranges of one text chunk, each range in constant time.

    Prefix sums of byte x P^position make the sum over a range; the inverse power
    takes the range's place out again, so equal bytes hash alike anywhere.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        need = len(values) + 1
        if len(Hasher._powers) < need:
            Hasher._powers = np.full(need, _PRIME, np.uint64)
            Hasher._inverses = np.full(need, _INVERSE, np.uint64)
            Hasher._powers[0] = Hasher._inverses[0] = 1
            np.multiply.accumulate(Hasher._powers, out=Hasher._powers)
            np.multiply.accumulate(Hasher._inverses, out=Hasher._inverses)
        self.sums = np.zeros(need, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * Hasher._powers[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * Hasher._inverses[starts])
