"""Vectorised text work inside tasks: words, window hashes and sliding minima over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes of text that are worked on at once, so that the arrays stay in the processor's cache; a longer
#: document is worked on alone.
BLOCK_BYTES = 256 << 10

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=U64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_STEP = U64(0x9E3779B97F4A7C15)
#: One odd factor for each doubling of a window.
_FACTORS = np.random.default_rng(20240301).integers(1, 2**64, 64, dtype=U64) | U64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is as good as random."""
    out = x >> U64(32)
    out ^= x
    out *= U64(0xBF58476D1CE4E5B9)
    out ^= out >> U64(29)
    return out


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks: first row, end row, bytes, and the byte offset of each row.

    The offsets count from the block's first byte and have one entry more than the block has rows.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a block of texts: hashes, places, and where each text begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> None:
        solid = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        first = solid.copy()
        first[1:] &= ~solid[:-1] | cut[1:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:] | cut[1:-1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.codes = self._hash(_LOWER[data] if lower else data, solid)

    def _hash(self, data: np.ndarray, solid: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, U64)
        begin = self.starts[0]
        gaps = np.diff(np.append(self.starts, len(data)))
        place = np.arange(begin, len(data)) - np.repeat(self.starts, gaps)
        powers = np.full(int(gaps.max()), _STEP)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        terms = _BYTE_CODES[data[begin:]] * powers[place]
        terms *= solid[begin:]
        return mix(np.add.reduceat(terms, self.starts - begin))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit code for each byte."""
    return _BYTE_CODES[data]


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive codes, by joining hashes of shorter runs."""
    out, have, level = codes, 1, 0
    while have < size and len(out):
        step = min(have, size - have)
        n = max(0, len(out) - step)
        joined = out[step:step + n] * _FACTORS[level]
        joined += out[:n]
        out, have, level = joined, have + step, level + 1
    return mix(out)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    out, have = values, 1
    while have < size and len(out):
        step = min(have, size - have)
        n = max(0, len(out) - step)
        out = np.minimum(out[:n], out[step:step + n])
        have += step
    return out


def inside(bounds: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` window starts leave the whole window of ``size`` within its own text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(total) + size <= ends[:total]


def found_again(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end positions of the maximal runs of true flags."""
    edge = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed longs."""
    return values.view(np.int64)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and the offset of each row."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
