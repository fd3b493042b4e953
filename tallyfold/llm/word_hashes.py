"""Word and shingle hashes of many texts at once, as numpy arrays over Arrow's own text buffers.

Nothing here loops over words in Python: a batch of texts is one run of bytes.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20_240_229))
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: A random value per byte; A-Z share those of a-z, and white space has none.
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
BYTE_VALUES[SPACE] = 0
SHINGLE = 5
_MULTIPLIERS = _RANDOM.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column, most: int = 1_000_000):
    """Cut an Arrow string column into runs of rows with about ``most`` bytes: (first row, bytes, offsets).

    A longer text is a run of its own.  Null texts are empty.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between white space, and where each text's words begin in them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    with np.errstate(over="ignore"):
        powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, np.uint64))
        hashes = mixed(np.add.reduceat(BYTE_VALUES[data[starts[0]:]] * powers[place], starts - starts[0]))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of five consecutive words per text, sorted, and each text's bounds in them.

    A text of one to four words has one shingle, all its words; without words it has none.
    """
    counts = np.diff(bounds)
    padded = np.concatenate([hashes, np.zeros(SHINGLE, np.uint64)])
    with np.errstate(over="ignore"):
        total = np.zeros(len(hashes), np.uint64)
        for j in range(SHINGLE):
            total += padded[j:j + len(hashes)] * _MULTIPLIERS[j]
        text = np.repeat(np.arange(len(counts)), counts)
        room = bounds[1:][text] - np.arange(bounds[0], bounds[0] + len(text))
        keep = room >= SHINGLE
        for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
            at, n = bounds[i], int(counts[i])
            total[at] = (hashes[at:at + n] * _MULTIPLIERS[:n]).sum(dtype=np.uint64) + np.uint64(n)
            keep[at] = True
        values, text = mixed(total[keep]), text[keep]
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    values, text = values[new], text[new]
    return values, np.searchsorted(text, np.arange(len(counts) + 1))
