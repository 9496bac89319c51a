"""Documents whose sets of word n-grams overlap: an exact Jaccard join, reported as components.

The product of the document by n-gram matrix with its transpose counts the n-grams that two documents share. Most of it
is never formed. N-grams are ordered by how many sets hold them, the rarest first; two sets that are similar enough
share one of their first ones, so only documents with such an n-gram in common are multiplied, cluster by cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import new_work_dir

from .blocks import bucket_bounds, column, empty_id, filled_id, pack, spread, unpack
from .components import connected_components
from .words import mix, slices

WORDS = 5
PERCENT = 75
TASK_MEMBERS = 10_000  # a larger cluster is multiplied in square blocks of this many documents
COLUMN_BLOCK = 128
SIGNS = ("sign1", "sign2", "n_shingles")  # equal for equal sets


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, sorted, and the bounds of each text's set. A shorter text is one n-gram."""
    tokens, sizes = [], []
    for _, words in slices(texts, lower=True):
        rows, counts = words.rows(), np.diff(words.bounds)
        found = [words.ngrams(n)] + [(h[k], at[k]) for size in range(1, n) for h, at in [words.ngrams(size)]
                                     for k in [counts[rows[at]] == size]]
        hashes, own = np.concatenate([h for h, _ in found]), rows[np.concatenate([at for _, at in found])]
        order = np.lexsort((hashes, own))
        hashes, own = hashes[order], own[order]
        first = np.ones(len(own), bool)
        first[1:] = (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1])
        tokens.append(hashes[first])
        sizes.append(np.bincount(own[first], minlength=len(counts)))
    sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
    return np.concatenate(tokens) if tokens else np.zeros(0, np.uint64), np.append(0, np.cumsum(sizes)).astype(np.int64)


def signatures(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """128 bits for each set, equal for equal sets."""
    sums = [np.append(np.uint64(0), np.cumsum(mix(tokens ^ np.uint64(seed)))) for seed in (0x5BD1E995, 0x27D4EB2F165667C5)]
    return np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], 1).view(np.int64)


class BlockSets:
    """The n-gram sets of a block of documents, and its distinct n-grams with the number of different sets they are in."""

    def __init__(self, docs: pa.Table, n: int):
        self.tokens, self.bounds = ngram_sets(column(docs, "text"), n)
        self.signs = signatures(self.tokens, self.bounds)
        _, self.firsts = np.unique(self.signs, axis=0, return_index=True)
        sizes = np.diff(self.bounds)
        chosen = np.zeros(len(sizes), bool)
        chosen[self.firsts] = True
        self.distinct, self.counts = np.unique(self.tokens[np.repeat(chosen, sizes)], return_counts=True)


def count_levels(docs: DataFrame, n: int, buckets: int) -> DataFrame:
    """`block`, `bucket` and `levels`: for each n-gram that a block sent, twice the logarithm of its number of sets.

    Level 0 means that no other set holds it. Hashes are cut to 32 bits behind the bucket's, which a few n-grams share;
    they then count together, in every document alike, and the order stays one order.
    """

    def send(table: pa.Table) -> pa.Table:
        sets = BlockSets(table, n)
        bounds = bucket_bounds(sets.distinct, buckets)
        data, counts = pack(sets.distinct, buckets, 4), np.minimum(sets.counts, 2**16 - 1).astype(np.uint16)
        block = table.column("block")[0].as_py()
        rows = [(b, block, data[i:j].tobytes(), counts[i:j].tobytes()) for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]
        return pa.table([list(x) for x in zip(*rows)] or [[]] * 4, schema=pa.schema(
            [("bucket", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())]))

    def answer(table: pa.Table) -> pa.Table:
        parts = [unpack(x.as_py(), 4) for x in column(table, "hashes")]
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in column(table, "counts")])
        _, which = np.unique(np.concatenate(parts), return_inverse=True)
        levels = (2 * np.log2(np.bincount(which, counts)) + 1e-9).astype(np.uint8)[which]
        cuts = np.cumsum([len(part) for part in parts])[:-1]
        return pa.table([column(table, "block"), column(table, "bucket"), pa.array([x.tobytes() for x in np.split(levels, cuts)], pa.binary())],
                        ["block", "bucket", "levels"])

    sent = docs.groupBy("block").applyInArrow(send, "bucket int, block int, hashes binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(answer, "block int, bucket int, levels binary")


def with_rare_ngrams(docs: DataFrame, n: int, percent: int, buckets: int) -> DataFrame:
    """Each document's set size and signature and, once for each set of a block that may have a partner, its n-grams.

    `rare` holds the n-grams of which a partner must share one: the first of the set in the common order, without those
    that no other set holds.
    """

    def read(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = BlockSets(table, n)
        parts = sorted(zip(column(answers, "bucket").to_pylist(), column(answers, "levels").to_pylist()))
        levels = np.frombuffer(b"".join(part for _, part in parts), np.uint8)
        rare, members = [None] * len(sets.signs), [None] * len(sets.signs)
        for i in sets.firsts.tolist():
            own = sets.tokens[sets.bounds[i] : sets.bounds[i + 1]]
            level = levels[np.searchsorted(sets.distinct, own)]
            first = np.lexsort((own, level))[: len(own) - (percent * len(own) + 99) // 100 + 1]
            first = first[level[first] > 0]
            if len(first):
                rare[i], members[i] = own[first].view(np.int64), own.tobytes()
        return pa.table([column(table, "doc"), pa.array(np.diff(sets.bounds)), pa.array(sets.signs[:, 0]), pa.array(sets.signs[:, 1]),
                         pa.array(rare, pa.list_(pa.int64())), pa.array(members, pa.binary())],
                        ["doc", "n_shingles", "sign1", "sign2", "rare", "members"])

    answers = count_levels(docs, n, buckets)
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        read, "doc long, n_shingles long, sign1 long, sign2 long, rare array<long>, members binary")


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set, the first one that it is linked with over any number of similar pairs.

    Multiplies the rows of the incidence matrix one after another with the columns of the sets that aren't reached yet,
    a block of columns at a time, and drops a pair as soon as the columns left can't lift it to the bound that the two
    sizes give.
    """
    sizes = np.array([len(s) for s in sets])
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.append(0, np.cumsum(sizes))
    root = np.full(len(sets), -1)
    open_sets = at = starts = None
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], reached = seed, [seed]
        while reached:
            row = reached.pop()
            if open_sets is None or 2 * np.count_nonzero(root < 0) <= open_sets:  # the matrix of what is left
                left = np.flatnonzero(np.repeat(root < 0, sizes))
                order = left[np.argsort(columns[left], kind="stable")]
                at, open_sets = np.searchsorted(bounds, order, "right") - 1, np.count_nonzero(root < 0)
                starts = np.searchsorted(columns[order], np.arange(columns.max() + 2))
            if not open_sets:
                break
            own = columns[bounds[row] : bounds[row + 1]]
            own = own[np.argsort(starts[own + 1] - starts[own], kind="stable")]
            needed = -(-percent * (sizes[row] + sizes) // (100 + percent))  # of the overlap, for each partner
            counts = np.zeros(len(sets), np.int64)
            for i in range(0, len(own), COLUMN_BLOCK):
                part = own[i : i + COLUMN_BLOCK]
                lengths = starts[part + 1] - starts[part]
                places = np.repeat(starts[part] - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
                hits = at[places]
                if i:
                    hits = hits[counts[hits] + len(own) - i >= needed[hits]]
                counts += np.bincount(hits, minlength=len(sets))
            partners = np.flatnonzero((counts >= needed) & (root < 0))
            root[partners] = seed
            reached += partners.tolist()
    return root


def set_classes(sets: DataFrame) -> DataFrame:
    """Each different set with the smallest id that has it, and in `class` a row that stands for it.

    That is a row with the set's n-grams, if any has them, so they are read there and not shuffled to find the classes.
    """
    holder = F.min(F.when(F.col("rare").isNotNull(), F.col("row")))  # ids may repeat, rows don't
    return sets.groupBy(*SIGNS).agg(F.coalesce(holder, F.min("row")).alias("class"), F.min("doc").alias("least_doc"))


def similar_documents(docs: DataFrame, n: int = WORDS, percent: int = PERCENT, task_members: int = TASK_MEMBERS) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of each document.

    Two documents are linked when their sets of distinct n-grams of words (A-Z in lower case) have a Jaccard similarity
    of at least `percent` hundredths; `component_id` is the smallest id that links reach. A text of fewer words is one
    n-gram; one without words, or null, has none and is linked with nothing. Rows that repeat an id are linked if their
    texts are. Null ids count as the largest and are given back as null.
    """
    spark = docs.sparkSession
    blocks, buckets = spread(spark)
    dealt = docs.select(filled_id().alias("doc"), "text").withColumn("block", F.pmod(F.xxhash64("doc", "text"), F.lit(blocks)).cast("int"))
    path = new_work_dir(spark, "ngram-sets")
    found = with_rare_ngrams(dealt, n, percent, buckets).withColumn("row", F.monotonically_increasing_id())
    found.write.mode("overwrite").parquet(path)
    sets = spark.read.parquet(path)

    signs, classes = list(SIGNS), set_classes(sets)
    wanted = sets.filter("rare IS NOT NULL").select(F.col("row").alias("class"), "rare", "members")
    rare = wanted.join(classes.select("class"), "class", "left_semi").select("class", F.explode("rare").alias("token"))
    least = rare.groupBy("token").agg(F.min("class").alias("least"), F.count("*").alias("n")).filter("n > 1")
    meeting = rare.join(least, "token").select(F.col("class").alias("a"), F.col("least").alias("b")).distinct()
    clusters = connected_components(meeting).withColumnRenamed("node", "class").withColumnRenamed("component", "cluster")

    parts = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / task_members).cast("int").alias("parts"))
    placed = clusters.join(parts.filter("parts > 1"), "cluster", "left").withColumn("part", F.expr("pmod(xxhash64(class), coalesce(parts, 1))"))
    square = F.expr("transform(sequence(0, coalesce(parts, 1) - 1), i -> struct(least(i, part) AS i, greatest(i, part) AS j))")
    tasks = wanted.join(placed.select("class", "cluster", F.explode(square).alias("at")), "class").select("cluster", "at.i", "at.j", "class", "members")

    def link(table: pa.Table) -> pa.Table:
        ids = column(table, "class").to_numpy()
        order = np.argsort(ids)
        members = column(table, "members")
        root = linked([np.frombuffer(members[i].as_py(), np.uint64) for i in order.tolist()], percent)
        return pa.table([ids[order], ids[order][root]], ["a", "b"])

    links = tasks.groupBy("cluster", "i", "j").applyInArrow(link, "a long, b long").filter("a <> b")
    found = connected_components(links)
    named = classes.join(found, F.col("class") == F.col("node"), "left").select(*signs, "least_doc", F.coalesce("component", "class").alias("component"))
    names = named.groupBy("component").agg(F.min("least_doc").alias("name"))
    result = sets.select("doc", *signs).join(named.join(names, "component").select(*signs, "name"), signs)
    return result.select(empty_id("doc").alias("doc_id"), "n_shingles", F.when(F.col("n_shingles") == 0, empty_id("doc"))
                         .otherwise(empty_id("name")).alias("component_id"))
