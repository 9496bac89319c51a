"""Hard negatives against a plain search over all pairs of vectors."""

import random
from collections import Counter
from math import floor, isfinite

import pytest
from pyspark.sql import functions as F

from fareline.llm.negatives import hard_negatives, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def plain_negatives(rows, every=10, positives=5, negatives=10):
    rows = [(i, [floor(256 * x) for x in v], label) for i, v, label in rows
            if i is not None and v is not None and label is not None and all(x is not None and isfinite(x) for x in v)]
    rows = list({(i, tuple(v), label) for i, v, label in rows})
    found = Counter()
    for anchor, vector, label in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fitting = [row for row in scored if row[2] != label and 30 * -score <= 100 * -row[0] <= 90 * -score]
            for rank, (own, i, _) in enumerate(fitting[:negatives], 1):
                found[anchor, positive, rank, i, -score, -own] += 1
    return found


def vectors(n=700, dims=6):
    rng = random.Random(7)
    rows = [(i, [round(rng.gauss(i % 3 == k, 0.4) * 8) / 8 for k in range(dims)], i % 3 if rng.random() < 0.7 else 0) for i in range(n)]
    odd = [(None, [1.0] * dims, 1), (n, None, 1), (n + 1, [1.0, None, 2.0], 1), (n + 2, [float("nan")] * dims, 1), (n + 3, [float("inf")] * dims, 1),
           (n + 4, [1.0] * dims, None), (n + 5, [], 2), (n + 6, [1.0, 1.0], 2), (n + 7, [0.5] * (dims + 2), 2), (10, [0.25] * dims, 1)]
    return [*rows, *odd, *rows[:40]]  # repeated rows


@pytest.mark.parametrize("tree_rows", [20_000, 90])
def test_mined_negatives(spark, tree_rows):
    rows = vectors()
    table = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA).repartition(4)
    found = hard_negatives(whole_vectors(table), F.col("vec_id") % 10 == 0, tree_rows=tree_rows).collect()
    assert Counter(map(tuple, found)) == plain_negatives(rows) and len(found) > 1000


def test_anchors_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr("fareline.llm.negatives.SENT_VALUES", 150)
    rows = vectors(200)
    found = hard_negatives(whole_vectors(spark.createDataFrame([(*row, 1) for row in rows], SCHEMA)), F.col("vec_id") % 10 == 0).collect()
    assert Counter(map(tuple, found)) == plain_negatives(rows)


def test_large_coordinates_and_an_empty_table(spark):
    rows = [(i, [float((i * 7919 % 101 - 50) * 2**14 + i), float(2**15 - i)], i % 2) for i in range(40)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, label int, rank int")
    assert Counter(map(tuple, hard_negatives(whole_vectors(table), F.col("vec_id") % 10 == 0).collect())) == plain_negatives(rows)
    assert hard_negatives(whole_vectors(table.limit(0)), F.col("vec_id") % 10 == 0).count() == 0
