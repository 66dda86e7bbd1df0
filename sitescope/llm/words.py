"""Words of whole Arrow batches as 64-bit hashes, without a Python object per word.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased. Its hash is a polynomial over
random byte values, read off running sums, so a batch costs a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
BLOCK = 1 << 21

SHINGLE = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the word (finaliser of a 64-bit hash)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """(value of each byte in the hash, whether it separates words)."""
    code = np.arange(256, dtype=np.uint64)
    code[65:91] += np.uint64(32)
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return mix((code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)), space


class WordHasher:
    """Finds and hashes the words of blocks of texts; keeps its tables between blocks."""

    BASE = 0xD6E8FEB86659FD93  # odd, so powers have inverses modulo 2**64

    def __init__(self) -> None:
        self.value, self.space = byte_tables()
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.power) < n + 1:
            for name, base in (("power", self.BASE), ("inverse", pow(self.BASE, -1, 1 << 64))):
                steps = np.full(n + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions at which words start and end (exclusive); none crosses a text's end."""
        word = ~self.space[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:] = ~word[:-1]
        after[:-1] = ~word[1:]
        return (np.flatnonzero(word & (before | cut[:-1])),
                np.flatnonzero(word & (after | cut[1:])) + 1)

    def hashes(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        self._grow(len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.power[: len(data)], out=total[1:])
        return mix((total[end] - total[start]) * self.inverse[start]
                   + (end - start).astype(np.uint64))


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets of the texts in them) of blocks of whole texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        last = min(last, len(texts))
        own = offsets[first: last + 1]
        yield first, data[own[0]: own[-1]], own - own[0]
        first = last


def hashed_words(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, word hashes, offsets of the texts in them), block by block."""
    for first, data, offsets in blocks(texts):
        start, end = hasher.spans(data, offsets)
        yield first, hasher.hashes(data, start, end), np.searchsorted(start, offsets)


def shingles(words: np.ndarray, width: int = SHINGLE) -> np.ndarray:
    """Distinct hashes, ascending, of a text's runs of ``width`` words; of all its words if there are fewer."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i: i + len(out)])
    return np.unique(out)
