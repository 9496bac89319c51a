"""The corpus pipeline, its stages, and rows whose ids repeat or are null or whose columns have an operator's names."""

import random
from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, good_documents, one_of_each_group, run, token_ids, without_benchmarks, without_shared_lines
from fareline.session import checkpoint_root, new_work_dir

from .rows import table

PLAIN = "a quiet morning by the lake where nobody had seen the boats leave for the far shore yet"
ITEM = "seven old keys hang behind the kitchen door and only the smallest of them opens the green box"


def test_stages_decide_by_row(spark):
    checkpoint_root(spark)
    folder = new_work_dir(spark, "test-tables")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(5, PLAIN), (5, PLAIN), (None, PLAIN), (7, PLAIN), (7, ITEM), (None, ITEM), (8, ""), (8, "")]
    docs = table(spark, rows).withColumn("row_key", F.monotonically_increasing_id()).checkpoint()
    left = lambda stage: Counter((r.doc_id, r.text) for r in stage(spark, docs, folder).collect())
    assert left(one_of_each_group) == Counter([(5, PLAIN), (7, ITEM), (8, ""), (8, "")])
    assert left(without_benchmarks) == Counter([(5, PLAIN), (5, PLAIN), (None, PLAIN), (7, PLAIN), (8, ""), (8, "")])


def prose(rng, n=90):
    """Made-up sentences that pass the quality rules."""
    words = "the old boat was on a quiet lake and many people came to see how it had been built of wood in the far north by two men who knew each other".split()
    return " ".join(rng.choice(words) + rng.choice(["", "", "", "s", "ly", "er"]) for _ in range(n)) + "."


def saved(spark, folder, name, rows):
    rows.write.parquet(f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_the_stages_in_order(spark):
    rng = random.Random(8)
    checkpoint_root(spark)
    folder = new_work_dir(spark, "test-tables")
    saved(spark, folder, "benchmark", spark.createDataFrame([(1, ITEM), (2, "Yes"), (3, "lake")], "item_id long, text string"))
    line = "This very line stands at the foot of each page of the site."
    texts = {i: prose(rng) + "\n" + line for i in range(1, 6)}
    texts |= {6: "More. " + texts[5], 7: prose(rng) + " " + ITEM, 8: "too short", 9: None, 10: prose(rng) + " yes"}
    rows = [*texts.items(), (None, prose(rng))]
    names = ("keep", "text_hash", "row_key", "row_key_", "failed_rules", "n_lines", "docs", "document", "block", "class", "component", "least_doc")
    docs = saved(spark, folder, "documents", table(spark, rows, **{name: f"own {name}" for name in names}))
    assert [name for name, _ in STAGES][:2] == ["quality rules", "line dedup"]

    good = saved(spark, folder, "good", good_documents(spark, docs, folder))
    assert {r.doc_id for r in good.collect()} == {1, 2, 3, 4, 5, 6, 7, 10, None}
    assert good.columns == [*docs.columns, "row_key__"]
    lines = saved(spark, folder, "lines", without_shared_lines(spark, good, folder))
    assert {r.doc_id: line in r.text for r in lines.collect() if r.doc_id and r.doc_id < 7} == {1: False, 2: False, 3: False, 4: False, 5: False, 6: True}
    assert all(r.n_chars == len(r.text) for r in lines.collect())
    once = saved(spark, folder, "once", one_of_each_group(spark, lines, folder))
    assert {r.doc_id for r in once.collect()} == {1, 2, 3, 4, 5, 7, 10, None}
    clean = saved(spark, folder, "clean", without_benchmarks(spark, once, folder))
    assert {r.doc_id for r in clean.collect()} == {1, 2, 3, 4, 5, 10, None}  # short items are no reason to drop a document
    for stage in (good, lines, once, clean):
        assert stage.columns == good.columns and all(r[name] == f"own {name}" for r in stage.collect() for name in names)
    ids = token_ids(spark, clean, folder).collect()
    assert {r.doc_id for r in ids} == {1, 2, 3, 4, 5, 10, None} and all(len(r.piece_ids) == 4 * r.n_tokens for r in ids)
    assert Counter(map(tuple, run(spark, folder).collect())) == Counter(map(tuple, ids))
