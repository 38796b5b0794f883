"""Words of whole text columns as NumPy arrays, straight from Arrow buffers.

Operators that compare texts word by word need 64-bit word hashes of every
document. Making Python strings for each word costs more than the comparison
itself, so the functions here work on the UTF-8 bytes of a whole Arrow batch:
words are maximal runs of bytes of a given class, with A-Z folded to a-z.
Batches are walked in slices that end between words, so memory stays bounded
however long one document is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: Leave every byte as it is.
SAME = np.arange(256, dtype=np.uint8)
#: Lower-case A-Z, leave every other byte as it is.
FOLD = SAME.copy()
FOLD[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is True for bytes within any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but space, tab, line feed, vertical tab, form feed and return.
NON_SPACE = byte_class((0, 8), (14, 31), (33, 255))
#: Digits, letters a-z in either case, and every character beyond ASCII.
ALPHANUMERIC = byte_class((48, 57), (65, 90), (97, 122), (128, 255))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) \
        else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def hashed_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray,
                 letters: np.ndarray = FOLD) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each row's words begin.

    Row ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``. A word never spans
    two rows. Equal words have equal hashes everywhere, in any process.
    ``letters`` says as which byte each byte counts.
    """
    (hashes,), bounds = hashed_word_starts(data, offsets, table, (), letters)
    return hashes, bounds


def hashed_word_starts(data: np.ndarray, offsets: np.ndarray, table: np.ndarray,
                       sizes: tuple[int, ...], letters: np.ndarray = FOLD) -> tuple[list[np.ndarray], np.ndarray]:
    """As ``hashed_words``, with hashes of each word's first bytes as well.

    There is one more array for each of ``sizes``; a shorter word counts whole.
    Hashes of words and of each size of starts never mean the same thing.
    """
    hashes, begins = [[np.zeros(0, np.uint64)] for _ in range(len(sizes) + 1)], []
    low, size = 0, len(data)
    breaks = offsets[1:-1]
    while low < size:
        high = min(low + SLICE_BYTES, size)
        while high < size and table[data[high - 1]] and table[data[high]]:
            gap = np.flatnonzero(~table[data[high:high + SLICE_BYTES]])
            high += int(gap[0]) if len(gap) else len(data[high:high + SLICE_BYTES])
        part = data[low:high]
        inside = table[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = breaks[np.searchsorted(breaks, low):np.searchsorted(breaks, high)] - low
        first[cuts] = inside[cuts]
        cuts = cuts[cuts > 0]
        last[cuts - 1] = inside[cuts - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _powers(len(part))
        sums = letters[part].astype(np.uint64)
        sums += np.uint64(1)
        sums *= up[:len(part)]
        before = sums[start]
        np.cumsum(sums, out=sums)
        for level, size_limit in enumerate((None, *sizes)):
            stop = end if size_limit is None else np.minimum(end, start + size_limit - 1)
            hashes[level].append(mix((sums[stop] - sums[start] + before) * down[start] + np.uint64(level)))
        begins.append(start + low)
        low = high
    begins = np.concatenate(begins) if begins else np.zeros(0, np.int64)
    return [np.concatenate(x) for x in hashes], np.searchsorted(begins, offsets)


def text_slices(data: np.ndarray, offsets: np.ndarray, size: int):
    """Ranges of rows that hold about ``size`` bytes each, at least one row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(end, rows)
        row = end
