"""Near duplicates by a Hamming join of MinHash signatures, confirmed on full sets of word n-grams.

A signature has 50 values of 16 bits in ten chunks of five; two sets of similarity s agree in each value with probability
s. By the pigeonhole principle, signatures that differ in fewer than 20 values have a chunk with one error at most. So
each chunk is filed under its five keys of four values, one for each place that an error can have, and all such pairs meet.
Of what meets, the Hamming distance leaves clusters of similar sets, in which the sets themselves are then compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.session import checkpoint_root, new_work_dir

from .blocks import column, empty_id, filled_id, spread
from .components import connected_components
from .overlap import ngram_sets, signatures
from .words import mix

WORDS, PERCENT = 3, 85
CHUNKS, CHUNK = 10, 5
MAX_DISTANCE = 25  # sets at the threshold differ in more values once in 10**9 pairs
TASK_MEMBERS, TASK_SHINGLES = 10_000, 2_000_000  # of one part of a group; a larger group is compared in square blocks of parts
FACTORS = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)


def min_hashes(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """16 bits of the smallest token of each set under each of 50 orders; sets without tokens get zeros."""
    full = np.flatnonzero(np.diff(bounds))
    found = np.zeros((len(bounds) - 1, len(FACTORS)), np.uint16)
    for i, factor in enumerate(FACTORS if len(full) else ()):
        found[full, i] = mix(np.minimum.reduceat(tokens * factor, bounds[full])).astype(np.uint16)
    return found


def chunk_keys(found: np.ndarray) -> np.ndarray:
    """For each signature, a key for each chunk and each place in it that is left out."""
    wide, keys = found.astype(np.uint64).reshape(-1, CHUNKS, CHUNK), []
    for place in range(CHUNK):
        rest = np.delete(wide, place, axis=2)
        packed = sum(rest[:, :, i] << np.uint64(16 * i) for i in range(CHUNK - 1))
        keys.append(mix(packed + mix(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(place + 1))))
    return np.concatenate(keys, axis=1).view(np.int64)


def with_signatures(docs: DataFrame, n: int) -> DataFrame:
    """`row` (a number for each row), `doc`, two hashes of the text, its set's size and identity, signature and keys."""

    def sign(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for start in range(0, len(table), 200):
                part = table.slice(start, 200)
                tokens, bounds = ngram_sets(part.column("text"), n)
                found, signs = min_hashes(tokens, bounds), signatures(tokens, bounds)
                rest = [pa.array(np.diff(bounds)), pa.array(signs[:, 0]), pa.array(signs[:, 1]), pa.array([x.tobytes() for x in found], pa.binary()),
                        pa.array(list(chunk_keys(found)), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*part.columns[:4], *rest], names)

    names = ["row", "doc", "text1", "text2", "n_shingles", "sign1", "sign2", "signature", "keys"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), filled_id().alias("doc"), *text_hashes(), "text")
    return rows.mapInArrow(sign, "row long, doc long, text1 long, text2 long, n_shingles long, sign1 long, sign2 long, signature binary, keys array<long>")


def text_hashes() -> list[Column]:
    return [F.xxhash64("text").alias("text1"), F.xxhash64(F.lit(1), "text").alias("text2")]


def first_linked(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of n members, the first one that links reach; `near` marks those of some members that one is linked with.

    A member is compared only with those not reached yet, so that a group of copies takes few comparisons.
    """
    root, left = np.arange(n), np.arange(n)
    while len(left):
        seed, left = left[0], left[1:]
        reached = [seed]
        while reached and len(left):
            hit = near(reached.pop(), left)
            root[left[hit]] = seed
            reached += left[hit].tolist()
            left = left[~hit]
    return root


def close_signatures(values: np.ndarray) -> np.ndarray:
    return first_linked(len(values), lambda row, others: np.count_nonzero(values[others] != values[row], axis=1) <= MAX_DISTANCE)


def similar_sets(tokens: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """`first_linked` for sets of a Jaccard similarity of at least `percent` hundredths; none is empty."""
    sizes, columns = np.diff(bounds), np.unique(tokens, return_inverse=True)[1]
    own = np.zeros(len(tokens), bool)

    def near(row: int, others: np.ndarray) -> np.ndarray:
        hit = 100 * np.minimum(sizes[others], sizes[row]) >= percent * np.maximum(sizes[others], sizes[row])
        chosen = others[hit]
        if len(chosen):
            ends = np.cumsum(sizes[chosen])
            places = np.repeat(bounds[chosen + 1] - ends, sizes[chosen]) + np.arange(ends[-1])
            mine = columns[bounds[row] : bounds[row + 1]]
            own[mine] = True
            common = np.add.reduceat(own[columns[places]], ends - sizes[chosen], dtype=np.int64)
            own[mine] = False
            hit[hit] = 100 * common >= percent * (sizes[row] + sizes[chosen] - common)
        return hit

    return first_linked(len(sizes), near)


def linked_in_groups(members: DataFrame, group: str, parts: Column, payload: str, link: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Links `a`, `b` (rows) within each group, of which `link` tells each member's first partner.

    Small groups share tasks. One of several `parts` is compared in square blocks of two parts, each a task.
    """
    slots = 4 * spread(members.sparkSession)[0]
    dealt = members.withColumn("_parts", parts.cast("int")).withColumn("_part", F.expr("cast(pmod(xxhash64(row), _parts) AS int)"))
    square = F.expr("transform(sequence(0, _parts - 1), k -> struct(least(k, _part) AS i, greatest(k, _part) AS j))")
    alone = F.when(F.col("_parts") > 1, F.col(group))
    tasks = dealt.select(alone.alias("alone"), F.when(alone.isNull(), F.pmod(F.xxhash64(group), F.lit(slots))).alias("slot"),
                         F.explode(square).alias("at"), F.col(group).alias("one"), "row", payload).select("alone", "slot", "at.*", "one", "row", payload)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("one", "ascending"), ("row", "ascending")])
        one, rows, data = column(table, "one").to_numpy(), column(table, "row").to_numpy(), column(table, payload)
        cuts = np.flatnonzero(np.diff(one, prepend=one[0] - 1 if one[0] > -2**63 else 0)) if len(one) else []
        root = np.concatenate([first + link(data.slice(first, last - first)) for first, last in zip(cuts, [*cuts[1:], len(one)])])
        return pa.table([rows, rows[root]], ["a", "b"])

    return tasks.groupBy("alone", "slot", "i", "j").applyInArrow(compare, "a long, b long").filter("a <> b").distinct()


def near_duplicates(docs: DataFrame, n: int = WORDS, percent: int = PERCENT, task_members: int = TASK_MEMBERS) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` of each document.

    Two documents are linked when their sets of distinct n-grams of words (A-Z in lower case) have a Jaccard similarity
    of at least `percent` hundredths, 80 or more; `component_id` is the smallest id that links reach, and the document
    that has it is `kept`. A text of fewer words is one n-gram; one without words, or null, has none and is linked with
    nothing. Rows that repeat an id are linked if their texts are. Null ids count as the largest and are given back as
    null; such a row is kept where no document of its component has an id.
    """
    if percent < 80:
        raise ValueError("the signatures find pairs of 80 hundredths or more")
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = new_work_dir(spark, "signatures")
    with_signatures(docs, n).write.parquet(path)
    signed, same = spark.read.parquet(path), ["sign1", "sign2", "n_shingles"]
    first = F.min(F.struct("row", "text1", "text2")).alias("first")
    sets = signed.filter("n_shingles > 0").groupBy(*same).agg(first, F.min("doc").alias("doc")).select(*same, "first.*", "doc")

    # Sets that share a key meet; keys with the same members are one group.
    filed = signed.join(sets.select("row"), "row", "left_semi").select("row", F.explode("keys").alias("key"))
    sums = filed.groupBy("key").agg(F.count("*").alias("n"), F.min("row").alias("least"), F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("members"))
    groups = sums.filter("n > 1").groupBy("n", "least", "members").agg(F.min("key").alias("key")).select("key", "n")
    meeting = filed.join(groups, "key").join(signed.select("row", "signature"), "row")
    close = linked_in_groups(meeting, "key", F.ceil(F.col("n") / task_members), "signature", lambda data: close_signatures(
        np.frombuffer(b"".join(data.to_pylist()), np.uint16).reshape(len(data), -1))).checkpoint()
    clusters = connected_components(close).select(F.col("node").alias("row"), F.col("component").alias("cluster")).join(sets, "row").checkpoint()

    size = F.greatest(F.ceil(F.count("*") / task_members), F.ceil(F.sum("n_shingles") / TASK_SHINGLES)).alias("parts")
    placed = clusters.join(clusters.groupBy("cluster").agg(size), "cluster")
    texts = docs.select("text", *text_hashes()).join(placed, ["text1", "text2"])
    once = texts.groupBy("row", "cluster", "parts").agg(F.first("text").alias("text"))
    links = linked_in_groups(once, "cluster", F.col("parts"), "text", lambda data: similar_sets(*ngram_sets(data, n), percent)).checkpoint()

    found = connected_components(links).select(F.col("node").alias("row"), F.col("component"))
    named = sets.join(found, "row", "left").withColumn("component", F.coalesce("component", "row"))
    names = named.groupBy("component").agg(F.min("doc").alias("name"))
    named = named.join(names, "component").select(*same, "name")
    result = signed.select("doc", *same).join(named, same, "left").withColumn("name", F.coalesce("name", "doc"))
    return result.select(empty_id("doc").alias("doc_id"), "n_shingles", empty_id("name").alias("component_id"), (F.col("doc") == F.col("name")).alias("kept"))
