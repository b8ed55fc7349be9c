"""Words of many texts at once, as numpy arrays over Arrow's UTF-8 buffers.

Word rules here are stated on bytes.  Every byte of a non-ASCII character is at
least 0x80, so a rule on ASCII characters means the same on bytes and on code
points.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20  # text handled at a time; bounds the arrays made from it

_BYTES = np.arange(256)
NOT_SPACE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
LETTER_OR_DIGIT = (_BYTES >= 0x80) | np.array([chr(b).isalnum() and b < 0x80 for b in _BYTES])

_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in _BYTES])
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible scrambling)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit hash per ordered pair."""
    return mix(first * np.uint64(0x9FB21C651E98DF25) + second)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return series(_BASE), series(pow(_BASE, -1, 2**64))


def _table_size(data: np.ndarray) -> int:
    return 1 << max(len(data) - 1, 1).bit_length()


@dataclass
class Words:
    """Words of consecutive texts; text i has words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # text i has bytes ``offsets[i]:offsets[i + 1]``
    sums: np.ndarray  # running sums behind the hashes

    def hashes_to(self, ends: np.ndarray) -> np.ndarray:
        """Hashes of what stands between each word's start and the given ends."""
        return mix((self.sums[ends] - self.sums[self.starts]) * _powers(_table_size(self.data))[1][self.starts])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def same_text_as_next(self) -> np.ndarray:
        """Whether word k and word k + 1 stand in one text; one entry less than words."""
        inner = np.ones(max(len(self.hashes) - 1, 0), bool)
        cuts = self.bounds[1:-1]
        inner[cuts[(cuts > 0) & (cuts < len(self.hashes))] - 1] = False
        return inner


def utf8_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, in_word: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of the bytes that ``in_word`` marks, hashed with A-Z lower-cased."""
    data, offsets = utf8_arrays(column)
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data, offsets, np.zeros(1, np.uint64))
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = in_word[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < size)]
    first[cuts] |= inside[1:-1][cuts]
    last[cuts - 1] |= inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_table_size(data))[0][:size], out=sums[1:])
    found = Words(starts, np.searchsorted(starts, offsets), starts, ends, data, offsets, sums)
    found.hashes = found.hashes_to(ends)
    return found


def chunks(batches: Iterable[pa.RecordBatch], column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``most`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8_arrays(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end
