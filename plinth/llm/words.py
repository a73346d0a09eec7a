"""Word splitting and hashing over whole Arrow batches, without a Python step per word.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  The letters A-Z are lower-cased first where a caller asks for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Batches are cut so that one piece holds about this many bytes; a longer text is a piece alone.
PIECE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.RandomState(20240601).randint(1, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (in place)."""
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_table(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        step = _BASE if kind == "up" else np.uint64(pow(int(_BASE), -1, 1 << 64))
        table = np.full(max(n, PIECE_BYTES), step, np.uint64)
        table[0] = 1
        _powers[kind] = np.cumprod(table)
    return _powers[kind][:n]


def utf8(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    """A text column as one large-binary array; null becomes the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    return column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets from 0) for runs of rows of about ``limit`` bytes."""
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of some texts: ``start`` and ``end`` byte positions, ``doc`` (row of the text)
    and a 64-bit ``hash`` of each, in text order; with ``stem``, also the hash ``stem`` of each
    word's first bytes, as many as that says."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, stem: int = 0):
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~_SPACE[data]
        change = inside[1:] != inside[:-1]
        first = change & inside[1:]
        last = change & inside[:-1]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        both = cuts[inside[cuts] & inside[cuts + 1]]  # words that touch at the border of two texts
        first[both] = True
        last[both] = True
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last)
        self.doc = np.searchsorted(offsets, self.start, "right") - 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[data] if lower else data] * _power_table("up", n), out=total[1:])
        scale = _power_table("down", n + 1)[self.start]

        def hashed(end: np.ndarray) -> np.ndarray:
            return mix((total[end] - total[self.start]) * scale + (end - self.start).astype(np.uint64))

        self.hash = hashed(self.end)
        if stem:
            self.stem = hashed(np.minimum(self.end, self.start + stem))
        self.per_doc = np.bincount(self.doc, minlength=len(offsets) - 1).astype(np.int64)


def word_hash(word: str) -> int:
    """The hash that :class:`Words` gives to ``word``."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(Words(data, np.array([0, len(data)])).hash[0])
