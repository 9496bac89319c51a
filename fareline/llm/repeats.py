"""Passages that an earlier document has already are removed, by automata of repeated phrases.

Blocks of documents, ordered by id, first tell hashed windows of words to buckets, which find the first block that has
each window. That block confirms the passage: it sends the phrase itself to the blocks that repeat it. Each of these
compiles the phrases it got into Aho-Corasick automata and streams all its documents through them. So a phrase travels
only to where it recurs, and nothing is removed that no automaton has found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import blocks_by_id, bucket_bounds, column, empty_id, filled_id, pack, spread, unpack
from .words import Words, covered, whole

WINDOW = 13
HASH_BYTES = 7  # behind the bits that name the bucket: the whole hash from 256 buckets on
SEED = 7  # words; two of them side by side leave no window of 13 without one
SHARD_WORDS = 500_000  # words of the phrases in one automaton
DIGITS = 3  # letters for each word


class BlockWindows:
    """A block's documents in the order of their ids, and their windows of words."""

    def __init__(self, docs: pa.Table, window: int):
        ids = column(docs, "doc").to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.texts = column(docs, "text").take(pa.array(self.order))
        self.ids, self.rank = ids[self.order], np.unique(ids[self.order], return_inverse=True)[1]
        self.words = whole(self.texts)
        self.hashes, self.at = self.words.ngrams(window)
        self.distinct, self.first = np.unique(self.hashes, return_index=True)  # the first place, so the smallest id

    def phrases(self, chosen: np.ndarray, window: int) -> tuple[list[bytes], np.ndarray]:
        """The passages that the chosen windows form, as they stand in the texts, and their documents' ranks."""
        at, rows = np.sort(self.at[chosen]), self.words.rows()
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(rows[at]) > 0)) + 1
        firsts = np.append(0, breaks) if len(at) else breaks
        lasts = np.append(breaks, len(at))[: len(firsts)] - 1
        spans = zip(self.words.starts[at[firsts]].tolist(), self.words.ends[at[lasts] + window - 1].tolist())
        return [self.words.data[a:b].tobytes() for a, b in spans], self.rank[rows[at[firsts]]]


def ask_first_blocks(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """For each block, the places in its sorted windows of those that later blocks repeat, and the blocks that do."""

    def send(table: pa.Table) -> pa.Table:
        distinct = BlockWindows(table, window).distinct
        bounds, data = bucket_bounds(distinct, buckets), pack(distinct, buckets, HASH_BYTES)
        rows = [(b, data[i:j].tobytes()) for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]
        return pa.table([pa.array([b for b, _ in rows], pa.int32()), pa.array([table.column("block")[0].as_py()] * len(rows), pa.int32()),
                         pa.array([data for _, data in rows], pa.binary())], ["bucket", "block", "hashes"])

    def ask(table: pa.Table) -> pa.Table:
        sent = sorted(zip(column(table, "block").to_pylist(), column(table, "hashes")), key=lambda x: x[0])
        parts = [unpack(data.as_py(), HASH_BYTES) for _, data in sent]
        sizes = [len(part) for part in parts]
        hashes, blocks = np.concatenate(parts), np.repeat(np.array([block for block, _ in sent], np.int32), sizes)
        places = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
        order = np.argsort(hashes, kind="stable")  # equal windows by their blocks
        new = np.append(True, np.diff(hashes[order]) > 0)
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))][~new]
        later = blocks[order][~new]
        by_block = np.argsort(blocks[first], kind="stable")
        first, later = first[by_block], later[by_block]
        owners, cuts = np.unique(blocks[first], return_index=True)
        split = lambda values: pa.array([x.tobytes() for x in np.split(values, cuts[1:])][: len(owners)], pa.binary())
        return pa.table([pa.array(owners), pa.array([table.column("bucket")[0].as_py()] * len(owners), pa.int32()), split(places[first]), split(later)],
                        ["block", "bucket", "places", "wanted_by"])

    sent = docs.groupBy("block").applyInArrow(send, "bucket int, block int, hashes binary")
    return sent.groupBy("bucket").applyInArrow(ask, "block int, bucket int, places binary, wanted_by binary")


def repeated_phrases(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """The phrases that a block repeats from earlier blocks: `block` and `phrases`."""

    def confirm(table: pa.Table, asked: pa.Table) -> pa.Table:
        blocks, phrases = [], []
        if len(table) and len(asked):
            own = BlockWindows(table, window)
            bounds = bucket_bounds(own.distinct, buckets)
            wanted = np.concatenate([bounds[bucket] + np.frombuffer(places, np.int32) for bucket, places in
                                     zip(column(asked, "bucket").to_pylist(), column(asked, "places").to_pylist())])
            wanted_by = np.concatenate([np.frombuffer(x, np.int32) for x in column(asked, "wanted_by").to_pylist()])
            order = np.argsort(wanted_by, kind="stable")
            blocks, cuts = np.unique(wanted_by[order], return_index=True)
            phrases = [own.phrases(own.first[part], window)[0] for part in np.split(wanted[order], cuts[1:])]
        return pa.table([pa.array(blocks, pa.int32()), pa.array(phrases, pa.list_(pa.binary()))], ["block", "phrases"])

    asked = ask_first_blocks(docs, window, buckets)
    return docs.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(confirm, "block int, phrases array<binary>")


def _letters(words: Words, vocabulary: np.ndarray) -> str:
    """A text of `DIGITS` letters for each word: its place in the vocabulary, or zeros for any other word.

    An automaton's node looks through its children one by one, so the letters are digits of a small base.
    """
    base = max(40, int(np.ceil((len(vocabulary) + 1) ** (1 / DIGITS))))
    place = np.searchsorted(vocabulary, words.hashes)
    number = np.where(vocabulary[np.minimum(place, len(vocabulary) - 1)] == words.hashes, place + 1, 0)
    return np.stack([number // base**i % base for i in range(DIGITS)], 1).astype(np.uint8).tobytes().decode("latin-1")


def automata(phrases: list[bytes], shard_words: int) -> Iterator[tuple[slice, Words, np.ndarray, ahocorasick.Automaton]]:
    """Shards of the phrases, each with its words, their vocabulary and an automaton of its seeds.

    Seeds are runs of `SEED` words, one behind the other from a phrase's start; each window of it has one inside.
    """
    sizes = np.cumsum([phrase.count(b" ") + phrase.count(b"\n") + 1 for phrase in phrases])
    first = 0
    while first < len(phrases):
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + shard_words, "right")))
        words = whole(pa.array(phrases[first:last], pa.binary()))
        vocabulary = np.unique(words.hashes)
        letters, automaton = _letters(words, vocabulary), ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            for place in range(start, end - SEED + 1, SEED):
                automaton.add_word(letters[DIGITS * place : DIGITS * (place + SEED)])
        automaton.make_automaton()
        yield slice(first, last), words, vocabulary, automaton
        first = last


def occurrences(own: BlockWindows, phrases: list[bytes], owners: np.ndarray, window: int, shard_words: int) -> np.ndarray:
    """First words of the windows that a phrase of a smaller rank has.

    The automaton finds the seeds in all documents; the windows around each are then compared with the phrases'.
    """
    found, ranks = [np.zeros(0, np.int64)], own.rank[own.words.rows()]
    for part, words, vocabulary, automaton in automata(phrases, shard_words):
        letters, ends = _letters(own.words, vocabulary), []
        for first, last in zip(own.words.bounds.tolist(), own.words.bounds[1:].tolist()):
            ends += [DIGITS * first + end + 1 for end, _ in automaton.iter(letters[DIGITS * first : DIGITS * last])]
        ends = np.array(ends, np.int64)
        seeds = ends[ends % DIGITS == 0] // DIGITS - SEED
        around = np.zeros(len(ranks), bool)
        for step in range(window - SEED + 1):
            around[np.maximum(seeds - step, 0)] = True
        near = np.flatnonzero(around[own.at])
        hashes, at = words.ngrams(window)
        rank = owners[part][words.rows()[at]]
        order = np.lexsort((rank, hashes))
        hashes, firsts = np.unique(hashes[order], return_index=True)
        if len(hashes):
            place = np.minimum(np.searchsorted(hashes, own.hashes[near]), len(hashes) - 1)
            near = near[(hashes[place] == own.hashes[near]) & (rank[order][firsts][place] < ranks[own.at[near]])]
            found.append(own.at[near])
    return np.unique(np.concatenate(found))


def remove_repeats(docs: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and `text`, the words that are left, joined by single blanks.

    A word goes when it lies in a run of `window` words that also stands in a document with a smaller id, judged on the
    texts as they came. `window` is at least 13. Rows that repeat an id don't take from each other. A null text has no words; null ids count as
    the largest and are given back as null.
    """
    if window < 2 * SEED - 1:
        raise ValueError(f"a window of {window} words can lie between two seeds of {SEED}")
    blocks, buckets = spread(docs.sparkSession)
    dealt = blocks_by_id(docs.select("doc_id", "text"), blocks).select(filled_id().alias("doc"), "text", "block")

    def strip(table: pa.Table, sent: pa.Table) -> pa.Table:
        own = BlockWindows(table, window)
        phrases = [phrase.as_py() for row in column(sent, "phrases") for phrase in row.values or ()] if len(sent) else []
        rows = own.words.rows()
        ranks = own.rank[rows[own.at]]
        smallest = ranks[own.first][np.searchsorted(own.distinct, own.hashes)]
        repeated = np.unique(own.hashes[ranks > smallest])
        local, owners = own.phrases(own.first[np.searchsorted(own.distinct, repeated)], window)
        repeats = occurrences(own, phrases + local, np.append(np.full(len(phrases), -1), owners), window, shard_words)
        kept = ~covered(repeats, window, len(rows))
        texts, removed = [], []
        for text, first, last in zip(own.texts, own.words.bounds.tolist(), own.words.bounds[1:].tolist()):
            words, stay = (text.as_py() or "").encode().split(), kept[first:last]
            removed.append(len(words) - int(stay.sum()))
            texts.append(b" ".join(compress(words, stay.tolist()) if removed[-1] else words).decode())
        return pa.table([own.ids, np.diff(own.words.bounds), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                        ["doc", "n_words", "n_removed", "text"])

    phrases = repeated_phrases(dealt, window, buckets)
    left = dealt.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(strip, "doc long, n_words long, n_removed long, text string")
    return left.select(empty_id("doc").alias("doc_id"), "n_words", "n_removed", "text")
