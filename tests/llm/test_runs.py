"""Periodic runs against a plain search over all periods."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fareline.llm.queries import run_digests
from fareline.llm.runs import periodic_runs, runs_of

from .rows import documents, table


def plain_runs(words, least=24, periods=3):
    """(start, end, period) of all runs: stretches with a smallest period that neither neighbour continues."""
    found = []
    for q in range(1, len(words) // periods + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            start, at, stop = at, end + 1, end + q
            if stop - start >= max(least, periods * q) and end > start:
                if not any(all(words[x] == words[x + p] for x in range(start, stop - p)) for p in range(1, q)):
                    found.append((start, stop, q))
    return sorted(found)


def repetitive(rng):
    words = []
    for _ in range(rng.randint(1, 6)):
        unit = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(1, rng.choice([3, 9, 20, 40])))]
        if rng.random() < 0.4:  # runs within runs
            unit = unit + unit[: rng.randint(0, len(unit))] * rng.randint(1, 9) + [9]
        words += (unit * rng.randint(1, 9))[: rng.randint(1, 250)]
    return words[:400]


@pytest.mark.parametrize("least", [24, 12, 5, 3])
def test_runs_of_repetitive_words(least):
    rng = random.Random(least)
    for _ in range(60):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 4))]
        bounds = np.append(0, np.cumsum([len(words) for words in texts]))
        symbols = np.concatenate([np.array(words) + 100 * i for i, words in enumerate(texts)]).astype(np.uint64)
        found = runs_of(symbols, np.repeat(bounds[1:], np.diff(bounds)), least)
        assert found.tolist() == [[s + at, e + at, q] for words, at in zip(texts, bounds) for s, e, q in plain_runs(words, least)]


def test_documents_without_their_repeated_periods(spark):
    rng = random.Random(4)
    rows = [*documents(), *((1000 + i, "\n ".join(f"w{x}" for x in repetitive(rng))) for i in range(40)), (None, "so it goes " * 20), (None, None),
            (5000, "ü é\t" * 5000), (5001, "a " * 23), (5002, "a " * 24)]
    wanted = Counter()
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 3000 else [(0, 10000, 2)] * (i == 5000)
        gone = {x for start, end, q in runs for x in range(start + q, end)}
        wanted[i, len(words), tuple((s, e - s, q) for s, e, q in runs), " ".join(w for x, w in enumerate(words) if x not in gone)] += 1
    found = periodic_runs(table(spark, rows, runs="clash", _found=1)).select("doc_id", "n_words", "runs", "collapsed", "_found").collect()
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in found) == wanted
    assert periodic_runs(table(spark, rows).limit(0)).count() == 0


def test_the_run_with_the_most_periods_comes_first(spark):
    text = "a b c " * 8 + "end " + "x " * 30 + "stop " + "y " * 30
    top, none = sorted(run_digests(table(spark, [(1, text), (2, "no run")])).collect())
    assert tuple(top)[1:6] == (3, 25, 30, 1, 30000) and tuple(none)[1:6] == (0, None, None, None, None)
    assert none.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # of an empty text
