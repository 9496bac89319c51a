"""The Jaccard join and the removal of repeated passages, against plain Python over all pairs and windows."""

import re
from collections import Counter

import numpy as np
import pytest

from fareline.llm.overlap import linked, set_classes, similar_documents
from fareline.llm.repeats import remove_repeats

from .rows import documents, sentence, table

ROWS = documents()
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def components(sets):
    root = list(range(len(sets)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(sets))]


def edited(rng, text, share):
    return " ".join("edit%d" % rng.randint(0, 9) if rng.random() < share else word for word in text.split(" "))


@pytest.mark.parametrize("task_members", [10_000, 7])
def test_components_of_similar_documents(spark, task_members):
    rng = __import__("random").Random(3)
    base = sentence(rng, 120)
    copies = [edited(rng, base, rng.choice([0.01, 0.03, 0.05])) for _ in range(60)]
    rows = sorted([*ROWS, *((3000 + i, text) for i, text in enumerate(copies)), (2000, "a b c"), (2001, "A  b\nC"), (2002, "a b c d")], key=lambda r: r[0])
    sets = [shingles(text) for _, text in rows]
    wanted = Counter((rows[i][0], len(s), rows[root][0]) for i, (s, root) in enumerate(zip(sets, components(sets))))
    found = similar_documents(table(spark, rows, n_shingles="clash"), task_members=task_members).collect()
    assert Counter(tuple(r) for r in found) == wanted


def test_null_ids_and_an_empty_table(spark):
    rows = [(None, "one text of some words for all"), (4, "one text of some words for all"), (None, None), (5, "")]
    found = similar_documents(table(spark, rows)).collect()
    assert Counter(tuple(r) for r in found) == Counter([(None, 3, 4), (4, 3, 4), (None, 0, None), (5, 0, 5)])
    assert similar_documents(table(spark, rows).limit(0)).count() == 0


def test_a_set_is_named_by_a_row_that_has_its_ngrams(spark):
    rows = [(0, 7, 1, 1, 9, None), (5, 8, 1, 1, 9, [3]), (6, 6, 1, 1, 9, [3]), (1, 2, 4, 4, 9, None), (2, 1, 4, 4, 9, None)]
    sets = spark.createDataFrame(rows, "row long, doc long, sign1 long, sign2 long, n_shingles long, rare array<long>")
    assert {(r.sign1, r["class"], r.least_doc) for r in set_classes(sets).collect()} == {(1, 5, 6), (4, 1, 1)}


def test_other_texts_without_an_id_or_with_the_same_stay_apart(spark):
    rng = __import__("random").Random(6)
    one, two, three = (sentence(rng, 80) for _ in range(3))
    rows = [(None, one), (None, two), (None, three), (4, one + " end"), (7, two + " end"), (7, three + " more of it"), (7, "quite another text")]
    sets = [shingles(text) for _, text in rows]
    found = Counter(tuple(r) for r in similar_documents(table(spark, rows)).collect())
    assert found == Counter((i, len(s), name) for (i, _), s, name in zip(rows, sets, [4, 7, 7, 4, 7, 7, 7]))


def test_product_links_as_all_pairs_do():
    rng = np.random.default_rng(1)
    for _ in range(30):
        base = rng.integers(0, 500, (4, 200))
        sets = [np.unique(np.where(rng.random(200) < rng.choice([0.02, 0.1, 0.2]), rng.integers(0, 500, 200), base[rng.integers(4)])) for _ in range(50)]
        assert linked([s.astype(np.uint64) for s in sets]).tolist() == components([set(s.tolist()) for s in sets])


@pytest.mark.parametrize("shard_words", [500_000, 100])
def test_repeated_passages_go_but_for_the_first(spark, shard_words):
    rng = __import__("random").Random(9)
    passage = sentence(rng, 40)
    rows = [*ROWS, *((1000 + i, sentence(rng, 8) + "\n" + " ".join(passage.split()[i % 9 : 40 - i % 5]) + " end") for i in range(40)),
            (2000, ("again and " * 30)), (2001, "and again " * 8), (None, passage), (None, passage)]
    words = [WORD.findall(text or "") for _, text in rows]
    order = [2**63 if i is None else i for i, _ in rows]
    first = {}
    for i, own in zip(order, words):
        for k in range(len(own) - 12):
            window = tuple(own[k : k + 13])
            first[window] = min(i, first.get(window, i))
    wanted = Counter()
    for (i, _), rank, own in zip(rows, order, words):
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < rank for j in range(13)}
        wanted[i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)] += 1
    found = remove_repeats(table(spark, rows, n_words="clash"), shard_words=shard_words).collect()
    assert Counter(tuple(r) for r in found) == wanted
    assert remove_repeats(table(spark, rows).limit(0)).count() == 0
