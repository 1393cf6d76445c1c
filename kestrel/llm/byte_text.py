"""Texts as one run of UTF-8 bytes, and the words in it, as NumPy arrays.

Words are runs of bytes other than space and the control characters 9 to 13, with A-Z in lower
case; each is represented by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; arrays of eight bytes for each of them stay in the processor's cache.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def _letter_values() -> np.ndarray:
    """A random value for each byte; 0 for separators, and one value for both cases of A-Z."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
    values[[32, *range(9, 14)]] = 0
    values[65:91] = values[97:123]
    return values


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_LETTERS = _letter_values()
_SEPARATOR = _LETTERS == 0
_BYTES = np.random.default_rng(21).integers(1, 2**63, 256, dtype=np.uint64)
_UP = _powers(_BASE, BLOCK)
_DOWN = _powers(pow(_BASE, -1, 2**64), BLOCK)


def mixed(values: np.ndarray, turn: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; each ``turn`` gives another spread."""
    out = values + np.uint64((0xBF58476D1CE4E5B9 * turn) & (2**64 - 1))
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column without NULLs, and where each text starts and ends in them."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of at most ``BLOCK`` bytes of data."""
    values = _LETTERS[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    first[borders] |= inside[borders]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    values *= _UP[:len(data)]
    return starts, mixed(np.add.reduceat(values, starts) * _DOWN[starts])


def _long_word(data: np.ndarray) -> np.uint64:
    """The hash of a word that is longer than a block."""
    total = 0
    for at in range(0, len(data), BLOCK):
        part = _LETTERS[data[at:at + BLOCK]]
        total += int((part * _UP[:len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at, 2**64)
    return mixed(np.array([total & (2**64 - 1)], np.uint64))[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and where each text's words start and end among them."""
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    at = 0
    while at < len(data):
        to = min(at + BLOCK, len(data))
        if to < len(data):
            gaps = np.flatnonzero(_SEPARATOR[data[at:to]])
            ends = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, to, "right")]
            cut = max(at + int(gaps[-1]) + 1 if len(gaps) else at, int(ends[-1]) if len(ends) else at)
            if cut == at:  # one word fills the block
                end = int(offsets[np.searchsorted(offsets, at, "right")])
                while to < end and not _SEPARATOR[data[to]]:
                    rest = np.flatnonzero(_SEPARATOR[data[to:min(to + BLOCK, end)]])
                    to = to + int(rest[0]) if len(rest) else min(to + BLOCK, end)
                starts.append(np.array([at]))
                hashes.append(np.array([_long_word(data[at:to])], np.uint64))
                at = to
                continue
            to = cut
        found, hashed = _word_hashes(data[at:to], offsets - at)
        starts.append(found + at)
        hashes.append(hashed)
        at = to
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def documents_of(batches: Iterator[pa.RecordBatch], text_col: int = 1, size: int = 16 << 20
                 ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches cut into runs of whole texts of about ``size`` bytes, with their bytes."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(text_col))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                   offsets[row:end + 1] - offsets[row])
            row = end


def _running_sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _UP[:len(data)], dtype=np.uint64)])


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on, for at most ``BLOCK`` bytes."""
    total = _running_sums(data)
    return (total[size:] - total[:-size]) * _DOWN[:len(data) - size + 1]


def range_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its stop, for at most ``BLOCK`` bytes."""
    total = _running_sums(data)
    return mixed((total[stop] - total[start]) * _DOWN[start])
