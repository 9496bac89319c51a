"""Token counts of a byte-level BPE vocabulary, with huge documents encoded in overlapping chunks."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
CHUNK, OVERLAP = 32_768, 512  # characters

#: One blank between two characters that aren't white space. The split pattern starts a token at such a blank whatever
#: stands before or after, and the special string holds none, so both sides of it can be encoded apart.
STABLE = re.compile(r"(?<=\S) (?=\S)")


class TokenCounter:
    """Counts tokens with a vocabulary of `tiktoken` ranks."""

    def __init__(self, rank_file: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        with open(rank_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.chunk, self.overlap = chunk, overlap
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.sizes = np.zeros(len(ranks) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.sizes[len(ranks)] = len(SPECIAL)

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def count(self, text: str) -> int:
        return len(self.encode(text)) if len(text) <= self.chunk else self._count_long(text)

    def _bounds(self, text: str) -> np.ndarray:
        """Where each token of a chunk starts, in bytes, and the chunk's end."""
        return np.concatenate([[0], np.cumsum(self.sizes[self.encode(text)])])

    def _count_long(self, text: str) -> int:
        """Encode overlapping chunks and go over from one to the next at a token boundary that both have.

        Where an overlap has no stable common boundary it is widened, and where the chunk has none at all the chunk
        grows, so that a text without blanks is encoded as a whole.
        """
        total, start, end, since = 0, 0, self.chunk, 0  # `since`: characters of the text that are counted
        bounds = self._bounds(text[:end])
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(since, end - overlap)
                following = self._bounds(text[begin : begin + self.chunk + overlap])
                cut = self._common(text, start, end, bounds, begin, following)
                if cut or begin == since:
                    break
                overlap *= 4
            if cut:
                total += self._between(text, start, bounds, since, cut)
                start, end, bounds, since = begin, begin + self.chunk + overlap, following, cut
            else:
                start, end = since, end + max(self.chunk, end - since)
                bounds = self._bounds(text[start:end])
        return total + self._between(text, start, bounds, since, len(text))

    @staticmethod
    def _between(text: str, start: int, bounds: np.ndarray, first: int, last: int) -> int:
        low = len(text[start:first].encode())
        low, high = np.searchsorted(bounds, [low, low + len(text[first:last].encode())])
        return int(high - low)

    @staticmethod
    def _common(text: str, start: int, end: int, bounds: np.ndarray, begin: int, following: np.ndarray) -> int:
        """The last stable boundary of the overlap at which a token starts in both chunks, or 0."""
        places = [m.start() + begin for m in STABLE.finditer(text[begin : end - 1])]
        offset = len(text[start:begin].encode())
        for place in reversed(places):
            at = len(text[begin:place].encode())
            if all(np.searchsorted(x, y) < len(x) and x[np.searchsorted(x, y)] == y for x, y in ((following, at), (bounds, offset + at))):
                return place
        return 0


@lru_cache(maxsize=2)
def token_counter(rank_file: str) -> TokenCounter:
    return TokenCounter(rank_file)


def count_tokens(docs: DataFrame, rank_file: str | None = None, limit: int = 512) -> DataFrame:
    """Append `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) to each document.

    `rank_file` must be readable on every executor; by default it is `byte_bpe_50k.tiktoken` in TOKENIZER_DIR. The
    special string inside a text counts as one token. A null or empty text has no tokens. Columns of `docs` named like
    an appended one are replaced.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(rank_file)
        for texts in batches:
            yield pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    text = F.coalesce("text", F.lit(""))
    counted = docs.drop("n_bytes", "n_tokens", "over_limit").withColumn("n_tokens", n_tokens.asNondeterministic()("text"))
    return counted.withColumns({"n_bytes": F.octet_length(text).cast("long"), "over_limit": F.col("n_tokens") > limit})
