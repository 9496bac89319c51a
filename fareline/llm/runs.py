"""Periodic runs of words in texts, found by internal pattern matching.

A run with period q that is three periods long holds a block of 2**k words, 2**k near q, that stands at a multiple of
2**k and occurs again q words further on. So only these dyadic blocks are looked for, each in the words next to it. A
suffix array has all occurrences of a block side by side; a wavelet tree over it gives the next one behind a place. The
occurrences of a block that overlaps itself form arithmetic progressions, which are taken as a whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, slices

MIN_WORDS, MIN_PERIODS = 24, 3
NONE = 2**62  # behind all places
RESULT = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


class Factors:
    """Ranks of all factors of 2**k words of some texts, up to the k at which all differ, and their suffix array."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        """`symbols` differ between texts; `ends` has the end of each symbol's text."""
        n = len(symbols)
        self.ranks = [np.append(np.unique(symbols, return_inverse=True)[1] + 1, 0)]
        while self.ranks[-1].max() < n:
            last, step = self.ranks[-1], 1 << len(self.ranks) - 1
            after = np.arange(step, n + step)
            pairs = last[:-1] * (n + 1) + np.where(after < ends, last[np.minimum(after, n)], 0)
            self.ranks.append(np.append(np.unique(pairs, return_inverse=True)[1] + 1, 0))
        self.places = np.argsort(self.ranks[-1][:-1])

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree from a and from b on, where a < b."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            total += (self.ranks[k][a + total] == self.ranks[k][np.minimum(b + total, len(self.places))]).astype(np.int64) << k
        return total

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree before a and before b, where a < b."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            left = a - total - (1 << k)
            inside, left = left >= 0, np.maximum(left, 0)
            total += (inside & (self.ranks[k][left] == self.ranks[k][left + b - a])).astype(np.int64) << k
        return total


class WaveletTree:
    """Answers, for many intervals of a sequence at once, which is the smallest value from a given one on."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, len(values).bit_length()))):
            zero = (values >> bit & 1) == 0
            self.levels.append((bit, np.append(0, np.cumsum(zero))))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value >= `least` in each interval from `low` up to `high`, or `NONE`."""
        rank, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros in self.levels:  # how many values are smaller
            one, at, to = (least >> bit & 1) == 1, zeros[a], zeros[b]
            rank += np.where(one, to - at, 0)
            a, b = np.where(one, zeros[-1] + a - at, at), np.where(one, zeros[-1] + b - to, to)
        missing, value, a, b = rank >= high - low, np.zeros(len(low), np.int64), low, high
        for bit, zeros in self.levels:  # the value of that rank
            at, to = zeros[a], zeros[b]
            one = rank >= to - at
            rank, value = np.where(one, rank - (to - at), rank), value | one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - at, at), np.where(one, zeros[-1] + b - to, to)
        return np.where(missing, NONE, value)


def candidates(factors: Factors, tree: WaveletTree, ends: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks of 2**k words and the distances below 2 * 2**k that may be the period of a run around them.

    Two occurrences at most half a block apart belong to a stretch of that period. The whole stretch is one step; a run
    that repeats it has the distance of either the starts or the ends of two such stretches as its period.
    """
    size, ranks = 1 << k, factors.ranks[k]
    firsts = np.append(0, np.cumsum(np.bincount(ranks[:-1])))
    block = np.arange(0, len(ends), size)
    block = block[block + size <= ends[block]]
    low, high = firsts[ranks[block]], firsts[ranks[block] + 1]
    block, low, high = (x[high - low > 1] for x in (block, low, high))
    at, found = block, []
    while len(block):
        following = tree.successor(low, high, at + 1)
        found.append((block, at - block))
        step = following - at
        near = step <= size // 2
        if near.any():
            own, here, period = block[near], at[near], step[near]
            stretch = [(x - factors.common_before(x, x + period), x + period + factors.common_after(x, x + period)) for x in (own, here)]
            found += [(own, period), (own, stretch[1][0] - stretch[0][0]), (own, stretch[1][1] - stretch[0][1])]
            last = here + (stretch[1][1] - size - here) // period * period
            following[near] = tree.successor(low[near], high[near], last + 1)
        go_on = following < block + 2 * size
        block, low, high, at = block[go_on], low[go_on], high[go_on], following[go_on]
    places, distances = (np.concatenate([part[i] for part in found] or [np.zeros(0, np.int64)]) for i in range(2))
    return places[distances > 0], distances[distances > 0]


@lru_cache(maxsize=100_000)
def prime_factors(n: int) -> tuple[int, ...]:
    found, factor = [], 2
    while factor * factor <= n:
        if n % factor == 0:
            found.append(factor)
            while n % factor == 0:
                n //= factor
        factor += 1
    return (*found, n) if n > 1 else tuple(found)


def runs_of(symbols: np.ndarray, ends: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """`start`, `end` and `period` of all runs, in that order."""
    if not len(symbols):
        return np.zeros((0, 3), np.int64)
    factors = Factors(symbols, ends)
    tree = WaveletTree(factors.places)
    longest = int(np.diff(np.unique(ends), prepend=0).max())
    found, k = [np.zeros((0, 3), np.int64)], (min_words // 3).bit_length() - 1
    while k < len(factors.ranks) and 3 << k <= longest:
        at, period = np.unique(np.stack(candidates(factors, tree, ends, k)), axis=1)
        inside = at + period < ends[at]
        at, period = at[inside], period[inside]
        start, end = at - factors.common_before(at, at + period), at + period + factors.common_after(at, at + period)
        long = end - start >= np.maximum(min_words, min_periods * period)
        found.append(np.stack([start, end, period], 1)[long])
        k += 1
    runs = np.unique(np.concatenate(found), axis=0)
    smallest = np.ones(len(runs), bool)
    for period in np.unique(runs[:, 2]).tolist():
        own = np.flatnonzero(runs[:, 2] == period)
        for factor in prime_factors(period):
            start, end, shorter = runs[own, 0], runs[own, 1], period // factor
            smallest[own] &= factors.common_after(start, start + shorter) < end - start - shorter
    return runs[smallest]


def texts_to_search(words: Words, min_words: int) -> np.ndarray:
    """Mark the texts in which some words, a third of the shortest run, recur within a third of the text: runs do so."""
    hashes, at = words.ngrams(min_words // 3)
    row = words.rows()[at]
    own = hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(own, kind="stable")
    again = (own[order][1:] == own[order][:-1]) & (3 * np.diff(at[order]) <= np.diff(words.bounds)[row[order][1:]])
    marks = np.zeros(len(words.bounds) - 1, bool)
    marks[row[order][1:][again]] = True
    return marks


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Append `n_words`, `runs` and `collapsed` to documents with a column `text`.

    A run is a stretch of words with smallest period q that no neighbouring word continues, of at least `min_words` and
    `min_periods` times q words (3 or more each). `runs` has `start` (from 0), `length` and `period` of each, by start,
    then period. `collapsed` is the text without the words that a run has behind its first period, joined by single
    blanks. Null and empty texts have no words, no runs and an empty result. Columns of `docs` named like an appended one
    are replaced.
    """
    if min_words < 3 or min_periods < 3:
        raise ValueError("runs have at least three periods and three words")

    @F.arrow_udf(RESULT)
    def search(texts: pa.Array) -> pa.Array:
        sizes, counts, runs, collapsed = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)], []
        for _, words in slices(texts):
            firsts, rows = words.bounds[:-1], words.rows()
            chosen = np.flatnonzero(texts_to_search(words, min_words)[rows])
            own = rows[chosen]
            ends = np.searchsorted(own, own, "right")
            found = runs_of(words.hashes[chosen] + own.astype(np.uint64), ends, min_words, min_periods)
            of_text = own[found[:, 0]]
            found[:, 1] -= found[:, 0]
            found[:, 0] = chosen[found[:, 0]]
            steps = np.zeros(len(rows) + 1, np.int64)
            np.add.at(steps, found[:, 0] + found[:, 2], 1)
            np.add.at(steps, found[:, 0] + found[:, 1], -1)
            collapsed.append(words.joined(steps[:-1].cumsum() == 0))
            found[:, 0] -= firsts[of_text]
            runs.append(found[np.lexsort((found[:, 2], found[:, 0], of_text))])
            counts.append(np.bincount(of_text, minlength=len(firsts)))
            sizes.append(np.diff(words.bounds))
        runs, offsets = np.concatenate(runs), np.append(0, np.cumsum(np.concatenate(counts)))
        structs = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
        joined = pa.concat_arrays(collapsed) if collapsed else pa.array([], pa.string())
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), lists, joined], ["n_words", "runs", "collapsed"])

    rest = [c for c in docs.columns if c not in ("n_words", "runs", "collapsed")]
    found = docs.select(F.struct(*rest).alias("docs"), search.asNondeterministic()("text").alias("found"))
    return found.select("docs.*", "found.*")
