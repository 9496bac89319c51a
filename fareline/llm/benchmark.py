"""Benchmark passages in documents, also with their numbers, names and units exchanged.

Windows of words are hash-joined with those of the benchmark, in any case of letters: word for word, and as templates, in
which numbers and units behind a number, or also names within a sentence, are typed placeholders. A match counts as far as
each value of the benchmark is exchanged for one value; where one is exchanged for a second, another part begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from .words import LOWER, SYMBOLS, Words, hash_spans, slices, word_hash

WINDOW = 8  # words
TOLD = 4  # words of a window that must be no placeholders
ENOUGH = 13  # words of an item that a document must hold, or all of a shorter item
INDEX_WORDS = 2_000_000  # benchmark words that go to all tasks at a time; a larger benchmark takes more passes

UNITS = np.array(word_hash("mm cm m km in ft yd mi mile miles mg g kg t oz lb lbs ml l s sec min h hr hour hours day days week weeks month "
                           "months year years km2 m2 m3 mph kmh w kw kwh v c f percent dollar dollars euro euros cent cents usd eur"), np.uint64)
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
LETTERS = np.array([ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c for c in range(0x800)])
LETTERS = np.where((LETTERS < 0x80) | (LETTERS >= 0x800), np.arange(0x800), LETTERS)  # lower case within two bytes of UTF-8


def fold_letters(words: Words) -> None:
    """Hash words with accented, Greek or Cyrillic capitals as in lower case; A-Z are so already."""
    data = words.data
    at = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xDF))
    code = (data[at].astype(np.int64) & 31) << 6 | data[at + 1] & 63
    at, code = at[LETTERS[code] != code], LETTERS[code][LETTERS[code] != code]
    if len(at):
        lower = LOWER[data]
        lower[at], lower[at + 1] = 0xC0 | code >> 6, 0x80 | code & 63
        changed = np.unique(np.searchsorted(words.starts, at, "right") - 1)
        words.hashes[changed] = hash_spans(lower, words.starts[changed], words.ends[changed])


def capitals(words: Words) -> np.ndarray:
    """Mark the words that start with a capital."""
    data = np.concatenate([words.data, np.zeros(2, np.uint8)])
    head, after = data[words.starts], data[words.starts + 1]
    return ((head >= 65) & (head <= 90)) | ((head == 0xC3) & (after >= 0x80) & (after <= 0x9E))


def kinds_of(texts: pa.Array) -> Iterator[tuple[int, Words, np.ndarray]]:
    """Slices of a text column with the kind of each word: that of its placeholder, or 0 for a word that has none."""
    for first, words in slices(texts, lower=True, separators=SYMBOLS):
        fold_letters(words)
        data, starts = words.data, words.starts
        number = (data[starts] >= 48) & (data[starts] <= 57)
        follows = np.zeros(len(starts), bool)  # within a sentence: only blanks or a comma since the last word
        follows[1:] = (starts[1:] - words.ends[:-1] <= 2) & np.isin(data[words.ends[:-1]], list(b" ,"))
        follows[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
        kinds = np.zeros(len(starts), np.uint64)
        unit = np.zeros(len(starts), bool)
        unit[1:] = number[:-1] & np.isin(words.hashes[1:], UNITS) & follows[1:]
        kinds[capitals(words) & follows], kinds[number], kinds[unit] = NAME, NUMBER, UNIT
        yield first, words, kinds


def windows_of(words: Words, kinds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all windows of n words, word for word, and of those with values and enough other words as templates.

    One template has placeholders for numbers and units, which any case of letters shows; the other for names as well.
    """
    parts = [words.ngrams(n)]
    names = kinds == NAME
    for slots, needed in (((kinds > 0) & ~names,) * 2, (kinds > 0, names)):
        hashes, at = words.ngrams(n, np.where(slots, kinds, words.hashes))
        count, has = (np.concatenate([[0], np.cumsum(marks)]) for marks in (slots, needed))
        told = (count[at + n] - count[at] <= n - TOLD) & (has[at + n] > has[at])
        parts.append((hashes[told], at[told]))
    return np.concatenate([part[0] for part in parts]), np.concatenate([part[1] for part in parts])


def item_windows(words: Words, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the windows of benchmark items; an item shorter than a window is one of its own length.

    Behind other words, the first word of an item may look like a name or a unit, so its window is also taken as such.
    """
    sizes, firsts, parts = np.diff(words.bounds), np.zeros(len(kinds), bool), []
    firsts[words.bounds[:-1][sizes > 0]] = True
    widths = np.minimum(sizes, WINDOW)[words.rows()]
    for n in np.unique(widths):
        hashes, at = windows_of(words, kinds, n)
        parts.append((hashes[widths[at] == n], at[widths[at] == n]))
        for kind, like in ((NAME, capitals(words)), (UNIT, np.isin(words.hashes, UNITS))):
            other = firsts & like & (kinds == 0)
            hashes, at = windows_of(words, np.where(other, kind, kinds), n)
            parts.append((hashes[other[at] & (widths[at] == n)], at[other[at] & (widths[at] == n)]))
    return tuple(np.concatenate([part[i] for part in parts]) if parts else np.zeros(0, kind) for i, kind in enumerate((np.uint64, np.int64)))


def longest_part(pairs: list[tuple[int, int]], slots: list[bool]) -> tuple[int, int]:
    """First and last + 1 of the longest run of word pairs in which each value stands for one value, both ways."""
    first, best = 0, (0, 0)
    last: tuple[dict, dict] = ({}, {})  # each value's last partner and its place
    for i, (pair, slot) in enumerate(zip(pairs, slots)):
        for seen, value, partner in zip(last, pair, pair[::-1]) if slot else ():
            before, at = seen.get(value, (partner, i))
            if before != partner:
                first = max(first, at + 1)
            seen[value] = partner, i
        if i + 1 - first > best[1] - best[0]:
            best = first, i + 1
    return best


@dataclass
class Index:
    """The windows of some benchmark items, sorted by hash, and the words that they stand in."""

    items: list
    item: np.ndarray  # of each word
    words: np.ndarray
    kinds: np.ndarray
    hashes: np.ndarray
    at: np.ndarray
    needed: np.ndarray  # words of each item that a document must hold

    @classmethod
    def of(cls, rows: list[Row]) -> Index:
        items, parts, n = [row.item_id for row in rows], [], 0
        for first, words, kinds in kinds_of(pa.array([row.text for row in rows], pa.string())):
            hashes, at = item_windows(words, kinds)
            parts.append((first + words.rows(), words.hashes, kinds, hashes, at + n))
            n += len(kinds)
        joined = [np.concatenate([part[i] for part in parts]) if parts else np.zeros(0, np.uint64) for i in range(5)]
        order = np.argsort(joined[3])
        needed = np.minimum(np.bincount(joined[0].astype(np.int64), minlength=len(items)), ENOUGH)
        return cls(items, joined[0], joined[1], joined[2], joined[3][order], joined[4][order], needed)

    def hits(self, words: Words, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all pairs of equal windows, in a slice and in the benchmark."""
        parts = [windows_of(words, kinds, n) for n in np.unique(np.minimum(self.needed[self.needed > 0], WINDOW))]
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes, at = (np.concatenate([part[i] for part in parts]) for i in range(2))
        low = np.searchsorted(self.hashes, hashes)
        hit = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes)
        low, high = low[hit], np.searchsorted(self.hashes, hashes[hit], "right")
        n = high - low
        return np.repeat(at[hit], n), self.at[np.repeat(high - n.cumsum(), n) + np.arange(n.sum())]

    def matches(self, words: Words, kinds: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """For each text and item that share a passage, the longest: its words, minus its first word, exchanged values."""
        place, own = self.hits(words, kinds)
        if not len(place):
            return {}
        row, item, shift = words.rows()[place], self.item[own], place - own  # the same shift in the same text: one passage
        order = np.lexsort((place, shift, item, row))
        place, row, item, shift = place[order], row[order], item[order], shift[order]
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0)]))
        ends = np.append(starts[1:], len(place))
        widths = np.minimum(self.needed[item], WINDOW)
        adds = np.minimum(np.diff(place, append=0), widths)  # words up to the passage's next window
        adds[ends - 1] = widths[ends - 1]
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for a, b in zip(starts, ends):
            if adds[a:b].sum() < self.needed[item[a]]:
                continue
            places = np.unique(place[a:b, None] + np.arange(widths[a]))
            agree = (self.kinds[places - shift[a]] > 0) | (self.words[places - shift[a]] == words.hashes[places])
            places = places[agree]  # not an item's first word that only looked like the same kind
            pairs = list(zip(self.words[places - shift[a]].tolist(), words.hashes[places].tolist()))
            low, high = longest_part(pairs, (self.kinds[places - shift[a]] > 0).tolist())
            if high - low >= self.needed[item[a]]:
                key, changed = (int(row[a]), int(item[a])), sum(x != y for x, y in set(pairs[low:high]))
                found[key] = max(found.get(key, (0, 0, 0)), (high - low, int(words.bounds[row[a]] - places[low]), changed))
        return found


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`doc_id` and `item_id` of each document that holds a benchmark passage, one row for each pair.

    `n_matched` counts the passage's words that agree, also as templates, at least `ENOUGH` of them or the whole of a shorter
    item; `n_exchanged` counts its values that the document exchanges for others; `first_word` is where it starts. Null
    and empty texts match nothing. Rows that repeat an id give one row for each pair of ids.
    """
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.length("text") / 4)).first()[0] or 0  # an upper estimate of its words
    parts = ceil(total / INDEX_WORDS)
    found = None
    for part in range(max(1, parts)):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts))) == part).orderBy("item_id", "text").collect()
        matched = _search(docs, Index.of(rows))
        found = matched if found is None else found.union(matched)
    best = F.max(F.struct("n_matched", (-F.col("first_word")).alias("first"), "n_exchanged")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.n_matched", "best.n_exchanged", (-F.col("best.first")).alias("first_word"))


def _search(docs: DataFrame, index: Index) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(index)  # at most INDEX_WORDS words

    @F.arrow_udf("array<struct<item:long,first_word:long,n_matched:long,n_exchanged:long>>")
    def search(texts: pa.Array) -> pa.Array:
        passages: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, words, kinds in kinds_of(texts):
            for (row, item), (n, start, changed) in sent.value.matches(words, kinds).items():
                passages[first + row].append({"item": item, "first_word": -start, "n_matched": n, "n_exchanged": changed})
        fields = [(c, pa.int64()) for c in ("item", "first_word", "n_matched", "n_exchanged")]
        return pa.array(passages, pa.list_(pa.struct(fields)))

    ids = docs.sparkSession.createDataFrame([(i, item) for i, item in enumerate(index.items)], "item long, item_id long")
    hits = docs.select("doc_id", F.explode(search.asNondeterministic()("text")).alias("hit")).select("doc_id", "hit.*")
    return hits.join(ids, "item").drop("item")
