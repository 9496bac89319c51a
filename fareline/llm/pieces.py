"""SentencePiece ids of whole texts by a table of distinct marked words.

The library writes each blank as a marker, U+2581. Where no piece of the vocabulary has a marker behind another
character, no merge can reach over a marked word's start, so each distinct marked word is segmented once and its ids
are put back wherever it stands.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
MARKED_WORDS = re.compile(r" +[^ ]*")
TABLE_ROWS = 700_000  # a table that has reached this size starts anew; with WORD_CHARS that bounds a task's memory
WORD_CHARS = 40  # longer words, as in texts without blanks, are segmented wherever they stand and not stored


class PieceTable:
    """Ids of marked words, kept as little-endian 32-bit integers."""

    def __init__(self, model_file: str):
        self.library = library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(library.id_to_piece, range(library.get_piece_size()))
        probe = "Ａ  ﬁ x "  # wide and joined letters and blanks that a normaliser would change
        self.splits = not any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces) and library.decode(library.encode(probe)) == probe
        self.begin, self.end = (self._pack([i]) for i in (library.bos_id(), library.eos_id()))
        self.lone = self._pack(library.encode("x ")[len(library.encode("x")):])
        self.ids: dict[str, bytes] = {}

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text with begin and end, packed."""
        if not self.splits or not text:
            return self.begin + self._pack(self.library.encode(text)) + self.end
        text = text.replace(MARKER, " ")
        words = text.split(" ")
        if "" in words:  # blanks at an end or side by side: they belong to the word behind them
            words = [word[1:] for word in MARKED_WORDS.findall(" " + text)]
        if len(self.ids) > TABLE_ROWS:
            self.ids.clear()
        missing = [word for word in dict.fromkeys(words) if word not in self.ids]
        if missing:
            self.ids.update(zip(missing, map(self._pack, self.library.encode(missing, num_threads=1))))
            self.ids[""] = self.lone
        found = b"".join([self.begin, *map(self.ids.__getitem__, words), self.end])
        for word in missing:
            if len(word) > WORD_CHARS:
                del self.ids[word]
        return found

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def piece_table(model_file: str) -> PieceTable:
    return PieceTable(model_file)


def model_path(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Append `piece_ids`, the packed ids (little-endian, 32 bits each) of each whole text with begin and end.

    `model_file` must be readable on every executor; by default it is `piece_bpe_32k.model` in TOKENIZER_DIR. A null
    text counts as empty: begin and end alone. A column of `docs` named like the appended one is replaced.
    """
    model_file = model_path(model_file)

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(model_file)
        for texts in batches:
            yield pa.array([table.encode(text.as_py() or "") for text in texts], pa.binary())

    return docs.withColumn("piece_ids", ids.asNondeterministic()("text"))


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Append `decoded`, the text that the library makes of `piece_ids`. Null ids give a null text."""
    model_file = model_path(model_file)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(model_file)
        for ids in batches:
            yield pa.array([None if x.as_py() is None else table.decode(x.as_py()) for x in ids], pa.string())

    return encoded.withColumn("decoded", texts.asNondeterministic()("piece_ids"))
