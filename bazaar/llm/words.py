"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than ASCII white space (space and \\x09 to \\x0D). Working on
bytes keeps accented letters whole, since every byte of a longer character is above 0x7F.
Hashes have 64 bits: texts are compared by hash, so two different words count as equal with
a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_WORD = np.ones(256, bool)
"""Separators that leave ASCII letters, digits and all characters beyond ASCII."""
NOT_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the SplitMix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, at least ``n`` of each."""
    if _powers[0].size < n:
        size = max(n, 1 << 16)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``.

    Yields (first row, row after the last, bytes, offsets). Nulls count as empty texts. A
    text longer than ``max_bytes`` gets a slice of its own, so memory follows the longest text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a slice: byte ranges, 64-bit hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # text i has words bounds[i] to bounds[i + 1]


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> Words:
    """The words of every text of a slice, in order."""
    inside = np.zeros(data.size + 2, bool)
    inside[1:-1] = ~separators[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < data.size)]
    first[cuts] |= inside[1:-1][cuts]
    last[cuts - 1] |= inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running polynomial sum."""
    power, inverse = _power_tables(data.size + 1)
    total = np.zeros(data.size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: data.size], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values (none if there are fewer)."""
    n = hashes.size - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words, A-Z lower-cased.

    A text with fewer words has its whole word sequence as its one shingle, and a text
    without words has none.
    """
    found = find_words(LOWER[data], offsets)
    all_runs = window_hashes(found.hashes, size)
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(all_runs[a : b - size + 1])
        else:
            yield window_hashes(found.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


class SlotIndex:
    """Numbers distinct hashes in the order they first appear, for values computed once each."""

    def __init__(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._slots = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return self._known.size

    def place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of every hash, and where each hash that is new first stands.

        New hashes take the next free slots in the order of the second array.
        """
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self._known, distinct)
        old = at < self._known.size
        old[old] = self._known[at[old]] == distinct[old]
        slots = np.empty(distinct.size, np.int64)
        slots[old] = self._slots[at[old]]
        slots[~old] = np.arange(self._known.size, self._known.size + distinct.size - old.sum())
        self._slots = np.insert(self._slots, at[~old], slots[~old])
        self._known = np.insert(self._known, at[~old], distinct[~old])
        return slots[inverse], first[~old]


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run hashes[start:end], which depends on the order of its values."""
    power, inverse = _power_tables(hashes.size + 1)
    total = np.zeros(hashes.size + 1, np.uint64)
    np.cumsum(hashes * power[: hashes.size], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
