"""Words and n-gram hashes of whole Arrow text columns, without a Python object per word.

All separators are ASCII, so words are cut on UTF-8 bytes. Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = bytes(b for b in range(128) if not chr(b).isalnum())  # all ASCII but letters and digits
SLICE_BYTES = 256 << 10  # texts are hashed in slices of about this size: bounded memory, arrays that stay in cache
WORD_BASE = 0xD1342543DE82EF95  # odd, so that its powers have inverses modulo 2**64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return powers.cumprod(dtype=np.uint64)


def _powers_to(base: int, n: int) -> np.ndarray:
    return _powers(base, max(18, int(n).bit_length()))[:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each data[start:end], eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each position on
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    hashes, left = mix((ends - starts).astype(np.uint64) + np.uint64(1)), ends - starts
    at, rest = np.arange(len(starts)), starts
    while len(at):
        hashes[at] = mix(hashes[at] * np.uint64(WORD_BASE) ^ (eights[rest] & masks[np.minimum(left, 8)]))
        longer = left > 8
        at, rest, left = at[longer], rest[longer] + 8, left[longer] - 8
    return hashes


class Words:
    """The words of some texts: `hashes` of all words in order, and `bounds` of each text's words among them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, separators: bytes = BLANKS):
        apart = np.zeros(256, bool)
        apart[list(separators)] = True
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~apart[data]
        starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        heads = offsets[:-1][np.diff(offsets) > 0]  # a word never runs on into the next text
        starts[heads] = inside[heads + 1]
        ends[heads[1:] - 1] = inside[heads[1:]]
        self.data, self.starts, self.ends = data, np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.offsets, self.bounds = offsets, np.searchsorted(self.starts, offsets)
        self.hashes = hash_spans(LOWER[data] if lower else data, self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """For each word, the text it stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def ngrams(self, n: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words within one text, and the index of each run's first word."""
        hashes = self.hashes if hashes is None else hashes
        at = np.arange(max(0, len(hashes) - n + 1))
        at = at[at + n <= np.repeat(self.bounds[1:], np.diff(self.bounds))[: len(at)]]
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers_to(WORD_BASE, len(hashes)), out=sums[1:])
        return mix((sums[at + n] - sums[at]) * _powers_to(pow(WORD_BASE, -1, 2**64), len(hashes))[at]), at

    def text(self, first: int, last: int) -> str:
        """The words from `first` up to `last`, joined by single blanks."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[first:last], self.ends[first:last])).decode()

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's words that `kept` marks, joined by single blanks."""
        steps, rows = np.zeros(len(self.data) + 1, np.int8), self.rows()[kept]
        steps[self.starts[kept]] += 1
        steps[self.ends[kept]] -= 1
        copied = steps[:-1].cumsum(dtype=np.int8).view(bool)
        blanks = self.ends[kept][:-1][rows[1:] == rows[:-1]]  # the separator behind each word but a text's last
        data = self.data.copy()
        data[blanks], copied[blanks] = 32, True
        offsets = np.append(0, np.cumsum(copied, dtype=np.int64))[self.offsets]
        large = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[copied]))
        return large.cast(pa.string())


def covered(at: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Mark the words that lie in a run of n words starting at one of the given indexes."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + n, -1)
    return steps[:-1].cumsum() > 0


def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the marks between each pair of neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])


def slices(texts: pa.Array, lower: bool = False, separators: bytes = BLANKS, size: int = SLICE_BYTES) -> Iterator[tuple[int, Words]]:
    """The first row and the `Words` of each slice of a text column, in order. Null texts have no words."""
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, Words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], lower, separators)
        first = last


def whole(texts: pa.Array) -> Words:
    """The `Words` of a text column that is small enough for one slice."""
    return next((words for _, words in slices(texts, size=2**62)), Words(np.zeros(0, np.uint8), np.zeros(1, np.int64)))


def word_hash(words: str) -> list[int]:
    """Hashes of the blank-separated words of a short string."""
    return next(slices(pa.array([words])))[1].hashes.tolist()
