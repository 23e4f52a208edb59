"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D) in the UTF-8 text.
All functions work on whole Arrow columns without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers of the two polynomial hashes, over bytes and over words.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
#: Bytes of text handled at once; a longer text is one block of its own.
BLOCK_BYTES = 1 << 20

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Words:
    """Words of consecutive texts: `first[i]:first[i + 1]` are the words of text i."""

    data: np.ndarray  # the bytes of all texts
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the total

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal for equal words in any text or process."""
        return mix(_range_sums(_BYTE_VALUES[self.data], self.starts, self.ends, BYTE_BASE))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers; tables have sizes of powers of two, so that blocks share them."""
    return _power_table(base, 1 << max(n, 1 << 12).bit_length())[:n]


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for every range; arithmetic is modulo 2**64."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    inverse = _powers(pow(base, -1, 2**64), len(values) + 1)
    return (sums[ends] - sums[starts]) * inverse[starts]


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive words; entry i starts at word i."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return mix(_range_sums(hashes, starts, starts + length, WORD_BASE))


def split(column: pa.Array, lower: bool = False) -> Words:
    """The words of a string column, with A-Z in lower case if asked; a null text has none."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw and len(column) else np.zeros(0, np.uint8)
    data = _LOWER[data] if lower else data
    offsets = offsets - (offsets[0] if len(offsets) else 0)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins or ends here
    edge[offsets] = True
    before, after = np.concatenate([[False], inside]), np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices with about `limit` bytes of text each, never inside a text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)
