"""Words of many texts at once, as NumPy arrays.

The text operators need a number per word for hundreds of millions of words. These helpers read the
UTF-8 bytes of an Arrow string column and find, hash and group words with array operations, so
no Python code runs per word. Texts are taken in slices of a few megabytes, which bounds the memory
of a task whatever the size of an Arrow batch; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000


def _table(word_bytes: np.ndarray, fold: bool = True) -> np.ndarray:
    """Per byte value: 0 if it separates words, else a random 64-bit number; folded, A-Z count as a-z."""
    values = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
    if fold:
        values[65:91] = values[97:123]
    return np.where(word_bytes, values, np.uint64(0))


_BYTES = np.arange(256)
#: Words are runs of anything but white space.
SPACED = _table(~np.isin(_BYTES, [32, 9, 10, 11, 12, 13]))
#: The same, but with case.
SPACED_CASED = _table(SPACED != 0, fold=False)
#: Words are runs of ASCII letters, digits and any non-ASCII characters.
LETTERS = _table((_BYTES >= 128) | np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123)]))

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 1 to n of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_STEP), -1, 2**64))
    return tuple(np.cumprod(np.full(n, x, np.uint64), dtype=np.uint64) for x in (_STEP, inverse))


_POWERS = _powers(SLICE_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finisher of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of `rows` texts in order. `start` and `end` are byte positions in `data`."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    inverses: np.ndarray

    def heads(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of the first `size` bytes of each longer word."""
        longer = np.flatnonzero(self.end - self.start > size)
        start = self.start[longer]
        return self.row[longer], mix((self.sums[start + size] - self.sums[start]) * self.inverses[start] + np.uint64(size))

    @property
    def rows(self) -> int:
        return len(self.counts)

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, table: np.ndarray) -> Words:
    """All words of the texts; words that are equal under the table have equal hashes.

    A word's hash is a polynomial in an odd base over its bytes. Prefix sums give every word's
    polynomial at once, and the inverse of the base moves each to exponent 0.
    """
    data, offsets = text_bytes(texts)
    begins = offsets[:-1][np.diff(offsets) > 0]
    inside = (table != 0)[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[begins] = False
    after[begins[1:] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    powers, inverses = _POWERS if len(data) <= SLICE_BYTES else _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers[: len(data)], out=sums[1:])
    row = np.repeat(np.arange(len(texts)), counts := np.diff(np.searchsorted(start, offsets)))
    return Words(data, offsets, start, end, mix((sums[end] - sums[start]) * inverses[start]), row, counts, sums, inverses)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(text_bytes(batch.column(column))[1])
        begin, total = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if total and total + size > SLICE_BYTES:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += size
        yield batch.slice(begin)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `width` words within one text, and the index of its first word."""
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hash[:n].copy()
    for k in range(1, width):
        total *= _STEP
        total += words.hash[k : k + n]
    at = np.flatnonzero(words.row[:n] == words.row[width - 1 :])
    return mix(total[at]), at
