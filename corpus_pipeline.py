"""From raw documents to token ids: filter by quality, drop shared lines, near duplicates and benchmark leaks, encode.

Each stage is a function of `(spark, docs, folder)`. Its result is written and read again as the next stage's input, so
that a stage starts from files and lost executors cost no more than its own work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.benchmark import find_benchmark_passages
from fareline.llm.lines import drop_shared_lines
from fareline.llm.overlap import similar_documents
from fareline.llm.pieces import encode_pieces
from fareline.llm.quality import STRICT, passes, quality_ledger
from fareline.session import checkpoint_root, new_work_dir
from fareline.sources.tables import read_table


ROW_KEY = "row_key"
LEAK_WORDS = 8  # a benchmark item of fewer words, like "Yes", says too little to drop a document for it


def key_of(docs: DataFrame) -> str:
    """The column of the rows' keys: the last one of that name, or of that name with underscores behind it."""
    return [c for c in docs.columns if c.rstrip("_") == ROW_KEY][-1]


def by_key(docs: DataFrame) -> DataFrame:
    """The texts with their rows' keys as ids."""
    return docs.select(F.col(key_of(docs)).alias("doc_id"), "text")


def set_aside(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and, out of the way of the names that an operator appends, the `document` without its text."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("document"))


def brought_back(columns: list[str], **changed: Column) -> list[Column]:
    """The columns of the documents that were set aside, in their order, some of them changed."""
    return [changed.get(c, F.col(c if c in ("doc_id", "text") else f"document.`{c}`")).alias(c) for c in columns]


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail no quality rule, each with a key by which later stages decide; a `doc_id` may repeat or be null.

    The key's column comes last. It is named `row_key`, with underscores behind it where the documents have such columns.
    """
    taken = max((len(c) - len(ROW_KEY) + 1 for c in docs.columns if c.rstrip("_") == ROW_KEY), default=0)
    good = quality_ledger(set_aside(docs)).filter(passes(STRICT))
    return good.select(*brought_back(docs.columns), F.monotonically_increasing_id().alias(ROW_KEY + "_" * taken))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that others keep; `n_chars` follows the text."""
    checkpoint_root(spark)
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return drop_shared_lines(set_aside(docs)).select(brought_back(docs.columns, n_chars=n_chars))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; documents without words all stay."""
    key = key_of(docs)
    groups = similar_documents(by_key(docs)).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key))
    kept = groups.join(docs.select(key, "doc_id"), key).groupBy("component_id").agg(first.alias("first")).select(f"first.{key}")
    return docs.join(kept, key, "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage of at least `LEAK_WORDS` words."""
    found = find_benchmark_passages(by_key(docs), read_table(spark, folder, "benchmark")).filter(F.col("n_matched") >= LEAK_WORDS)
    return docs.join(found.select(F.col("doc_id").alias(key_of(docs))).distinct(), key_of(docs), "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, packed as little-endian 32-bit integers, and their number."""
    return encode_pieces(docs).select("doc_id", "source", "lang", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"), "piece_ids")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written below the checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "pipeline")
        stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
