"""Licence notices in texts, by an exact set-similarity join with notice templates.

Tokens are pairs of neighbouring words. A text's blocks are runs of twice a template's length that start at every
length of it, so that any stretch as long as the template lies in one block. A block meets a template when it holds at
least `CONTAINMENT` of the template's tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SYMBOLS, slices, word_hash

CONTAINMENT = 0.85

#: Names that stand for a licence wherever their words stand side by side.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by which works declare their licence.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]

RESULT = ("struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,labels:string,score:double>")


def tokens_of(texts: pa.Array) -> Iterator[tuple]:
    """Slices of a text column with their tokens and the index of each token's first word."""
    for first, words in slices(texts, lower=True, separators=SYMBOLS):
        yield first, words, *words.ngrams(2)


@dataclass
class Template:
    """A template's distinct tokens, the globally rarest first."""

    label: str
    n_words: int
    tokens: np.ndarray
    needed: int

    @property
    def prefix(self) -> np.ndarray:
        """Any block with enough of the tokens has one of these."""
        return self.tokens[: len(self.tokens) - self.needed + 1]


def _read(templates: list[tuple[str, str]], containment: float, counts: dict[int, int]) -> list[Template]:
    read = []
    for label, notice in templates:
        _, words, tokens, _ = next(tokens_of(pa.array([notice])))
        tokens = sorted(set(tokens.tolist()), key=lambda t: (counts.get(t, 0), t))
        read.append(Template(label, len(words.hashes), np.array(tokens, np.uint64), ceil(containment * len(tokens))))
    return read


def token_counts(docs: DataFrame, tokens: np.ndarray) -> dict[int, int]:
    """How often each of the given tokens stands in all texts; as many rows as tokens come back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(tokens), np.int64)
        for batch in batches:
            for _, _, found, _ in tokens_of(batch.column(0)):
                sums += np.bincount(np.searchsorted(tokens, found[np.isin(found, tokens)]), minlength=len(tokens))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(tokens))), pa.array(sums)], ["token", "n"])

    rows = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    return {int(tokens[row.token]): row.n for row in rows}


def meet(template: Template, words, found: np.ndarray, at: np.ndarray, rows: np.ndarray) -> dict[int, float]:
    """The texts of a slice with a block that meets the template, and their best containment."""
    near = np.unique(rows[np.isin(found, template.prefix)])  # prefix filter
    if not len(near):
        return {}
    kept = np.flatnonzero(np.isin(rows, near) & np.isin(found, template.tokens))
    order = np.argsort(template.tokens)
    rank = order[np.searchsorted(template.tokens, found[kept], sorter=order)]
    place = (at[kept] - words.bounds[rows[kept]]) // template.n_words
    blocks = np.unique(np.concatenate([np.stack([rows[kept], place - step, rank], 1) for step in (0, 1)]), axis=0)
    keys, first, sizes = np.unique(blocks[:, :2], axis=0, return_index=True, return_counts=True)
    lengths = np.diff(words.bounds)[keys[:, 0]] - np.maximum(keys[:, 1], 0) * template.n_words
    possible = (lengths > template.needed) & (len(template.tokens) - blocks[first, 2] >= template.needed)  # length and position filters
    best: dict[int, float] = {}
    for row, size in zip(keys[possible, 0].tolist(), sizes[possible].tolist()):
        if size >= template.needed:
            best[row] = max(best.get(row, 0.0), size / len(template.tokens))
    return best


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Append the licences that each whole text names or declares.

    `n_base`, `first_word`, `last_word` and `base_labels` come from the places of the phrases, `labels` also from the
    templates met; `score` is 1 where a phrase stands, else the best containment, 0 without any. Words are counted
    from 0. A null or empty text has no words, no labels and score 0. Columns of `docs` named like an appended one
    are replaced. Templates and phrases are parameters and small; texts never leave their partition.
    """
    vocabulary = np.unique(np.concatenate([t.tokens for t in _read(templates, containment, {})]))
    known = _read(templates, containment, token_counts(docs, vocabulary))
    names = [(np.array(word_hash(phrase), np.uint64), label) for phrase, label in phrases.items()]

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for _, words, found, at in tokens_of(texts):
            n = len(words.bounds) - 1
            rows = words.rows()
            base = [([], set()) for _ in range(n)]
            for hashes, label in names:
                places = np.flatnonzero(words.hashes == hashes[0])
                for step, value in enumerate(hashes[1:], 1):
                    places = places[places + step < len(rows)]
                    places = places[(words.hashes[places + step] == value) & (rows[places + step] == rows[places])]
                for place in places.tolist():
                    row = int(rows[place])
                    base[row][0].append(place - int(words.bounds[row]))
                    base[row][1].add(label)
            met: dict[int, dict[str, float]] = {}
            listed = np.isin(found, vocabulary)
            found, at = found[listed], at[listed]
            for template in known:
                for row, score in meet(template, words, found, at, rows[at]).items():
                    labels = met.setdefault(row, {})
                    labels[template.label] = max(labels.get(template.label, 0.0), score)
            for row, (places, labels) in enumerate(base):
                more = met.get(row, {})
                out.append({"n_words": int(words.bounds[row + 1] - words.bounds[row]), "n_base": len(places),
                            "first_word": min(places, default=None), "last_word": max(places, default=None),
                            "base_labels": ",".join(sorted(labels)), "labels": ",".join(sorted(labels | set(more))),
                            "score": 1.0 if places else max(more.values(), default=0.0)})
        kind = pa.struct([*((c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")),
                          ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])
        return pa.array(out, kind)

    names_out = [part.split(":")[0] for part in RESULT[7:-1].split(",")]
    return docs.drop(*names_out).withColumn("_found", scan.asNondeterministic()("text")).select("*", "_found.*").drop("_found")
