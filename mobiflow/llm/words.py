"""Words of Arrow text batches as numpy arrays.

Splitting works on the UTF-8 bytes of a whole batch at once, so a word costs a
few nanoseconds instead of a Python object. Every separator used here is ASCII,
and ASCII bytes never occur inside a longer UTF-8 character, so a byte table
decides exactly what belongs to a word.

Words and word windows are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time, which bounds the memory of the temporaries.
SLICE_BYTES = 2 << 20
_LONG_WORD = 1024
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _separated_by(*ranges: tuple[int, int]) -> np.ndarray:
    """Byte table that is True for bytes of words; ``ranges`` are the separators."""
    table = np.ones(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = False
    return table


# Anything but blank, tab, line feed, vertical tab, form feed, carriage return.
NOT_BLANK = _separated_by((0x20, 0x20), (0x09, 0x0D))
# ASCII digits, ASCII lower-case letters and every character beyond ASCII.
ALPHANUMERIC = _separated_by((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = bytes(range(256)).lower()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# Masks that keep the first 0 to 8 bytes of a little-endian word.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


@dataclass
class Words:
    """Words of a batch of texts.

    ``data`` holds the texts' bytes, ``rows`` the offset of each text in it;
    word w is ``data[begin[w]:end[w]]``; text r has the words
    ``first[r]:first[r + 1]``.
    """

    data: np.ndarray
    rows: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word, taking in eight bytes of every word at a time."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        size = self.end - self.begin
        out = mix(eight[self.begin] & _FIRST_BYTES[np.minimum(size, 8)] ^ size.astype(np.uint64) * _MULTIPLIER)
        done, longer = 8, np.flatnonzero((size > 8) & (size <= _LONG_WORD))
        while len(longer):
            more = eight[self.begin[longer] + done] & _FIRST_BYTES[np.minimum(size[longer] - done, 8)]
            out[longer] = mix(out[longer] * _MULTIPLIER + more)
            done += 8
            longer = longer[size[longer] > done]
        for w in np.flatnonzero(size > _LONG_WORD):
            digest = blake2b(self.data[self.begin[w] : self.end[w]], digest_size=8).digest()
            out[w] = int.from_bytes(digest, "little")
        return out


def slices(sizes: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes sum to at most ``limit``, or that hold one larger row."""
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, stop
        start, done = stop, int(ends[stop - 1])


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, or of one longer text."""
    return slices(pc.fill_null(pc.binary_length(texts), 0), limit)


def split_words(texts: pa.Array, in_word: np.ndarray = NOT_BLANK, lower: bool = False) -> Words:
    """Split texts at every byte outside ``in_word``; null is an empty text.

    ``lower`` maps A-Z to a-z first and leaves all other characters alone.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[rows[0] : rows[-1]] if data else np.empty(0, np.uint8)
    rows = rows - rows[0]
    if lower:
        data = np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)
    inside = np.frombuffer(data.tobytes().translate(in_word.tobytes()), bool)
    filled = rows[:-1] < rows[1:]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A text's first and last bytes bound a word whatever its neighbours hold.
    edge = rows[:-1][filled]
    opens[edge] = inside[edge]
    edge = rows[1:][filled] - 1
    closes[edge] = inside[edge]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, rows, begin, end, np.searchsorted(begin, rows))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, by doubling the run length."""
    out, done, block, width = None, 0, hashes, 1
    left = size
    while True:
        if left & 1:
            if out is None:
                out, done = block, width
            else:
                n = max(0, len(hashes) - done - width + 1)
                out = mix(out[:n] * _MULTIPLIER + block[done : done + n])
                done += width
        left >>= 1
        if not left:
            return out[: max(0, len(hashes) - size + 1)]
        n = max(0, len(hashes) - 2 * width + 1)
        block = mix(block[:n] * _MULTIPLIER + block[width : width + n])
        width *= 2


def window_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of the ``size``-word windows inside each text, and their text's row."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(row)) - before[row] + first[:-1][row], row


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one blank."""
    data = words.data.copy()
    used = np.zeros(len(data) + 1, dtype=np.int8)
    kept = np.flatnonzero(keep)
    np.add.at(used, words.begin[kept], 1)
    np.add.at(used, words.end[kept], -1)
    used = np.cumsum(used[:-1], dtype=np.int8).astype(bool)
    row = np.searchsorted(words.first, kept, side="right") - 1
    blank = words.end[kept[:-1]][row[:-1] == row[1:]]
    used[blank] = True
    data[blank] = 0x20
    ends = np.concatenate(([0], np.cumsum(used)))[words.rows]
    return pa.LargeStringArray.from_buffers(len(words.rows) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[used]))


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All integers of the ranges that start at ``first`` and hold ``count`` values."""
    before = np.cumsum(count) - count
    return np.arange(int(count.sum())) + np.repeat(first - before, count)


def flat_list(lists: pa.Array, field: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the row of each."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    values = lists.flatten()
    values = values.field(field) if field else values
    return values.to_numpy(zero_copy_only=False), np.repeat(np.arange(len(counts)), counts)
