"""The Hamming join of signatures against all pairs of sets."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fareline.llm.hamming import CHUNK, CHUNKS, chunk_keys, near_duplicates

from .rows import documents, sentence, table


def shingles(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def plain_components(rows, percent=85):
    """Counts of (doc_id, n_shingles, component_id, kept); a null id is the largest."""
    sets, root = [shingles(text) for _, text in rows], list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (own, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), 2**63), 2**63 if own is None else own)
    names = [least[find(i)] for i in range(len(rows))]
    return Counter((own, len(s), None if name == 2**63 else name, name == (2**63 if own is None else own)) for (own, _), s, name in zip(rows, sets, names))


def near_copies(rng, n, words=150):
    base = sentence(rng, words).split()
    return [" ".join("edit%d" % rng.randint(0, 9) if rng.random() < rng.choice([0.005, 0.02, 0.04]) else word for word in base) for _ in range(n)]


@pytest.mark.parametrize("task_members", [10_000, 7])
def test_components_of_near_duplicates(spark, task_members):
    rng = random.Random(11)
    rows = [*documents(), *((3000 + i, text) for i, text in enumerate(near_copies(rng, 70))), (2000, "a b c d"), (2001, "A  b\nC d"), (2002, "a b"), (2003, "b A"), (2004, "A b")]
    found = near_duplicates(table(spark, rows, n_shingles="clash", row=1), task_members=task_members).collect()
    assert Counter(map(tuple, found)) == plain_components(rows)


def test_repeated_and_null_ids_keep_their_own_components(spark):
    rng = random.Random(2)
    one, two = near_copies(rng, 1)[0], near_copies(rng, 1)[0]
    rows = [(None, one), (4, one + " end"), (None, two), (None, two), (7, two + " end"), (7, "quite another text"), (None, "a text of its own"), (None, None), (5, "")]
    assert Counter(map(tuple, near_duplicates(table(spark, rows)).collect())) == plain_components(rows)
    assert near_duplicates(table(spark, rows).limit(0)).count() == 0


def test_signatures_within_the_guaranteed_distance_share_a_key():
    rng = np.random.default_rng(3)
    for _ in range(300):
        signs = np.repeat(rng.integers(0, 2**16, (1, CHUNKS * CHUNK), np.uint16), 2, axis=0)
        places = rng.choice(CHUNKS * CHUNK, 2 * CHUNKS - 1, replace=False)
        signs[1, places] ^= rng.integers(1, 2**16, len(places), np.uint16)
        first, second = chunk_keys(signs)
        assert set(first.tolist()) & set(second.tolist())
