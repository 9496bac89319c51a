"""Jobs of `(spark, folder)` over the text tables of one data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.session import checkpoint_root, new_work_dir
from fareline.sources.tables import read_table

from . import benchmark, hamming, licenses, lines, negatives, overlap, pieces, quality, repeats, runs, shards, tokens, urls


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or declares."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of all documents with the verdicts of the base and the strict policy."""
    ledger = quality.quality_ledger(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return ledger.withColumns({"base_failed": ~quality.passes(quality.BASE), "kept": quality.passes(quality.STRICT)})


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents and the texts decoded from them, as counts and digests."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs))
    return decoded.select("doc_id", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("piece_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards of near equal bytes."""
    checkpoint_root(spark)
    placed = shards.shard_documents(read_table(spark, folder, "documents"), new_work_dir(spark, "slot-maps"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that other documents keep."""
    checkpoint_root(spark)
    kept = lines.drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its URL's rules and those of its aliases."""
    checkpoint_root(spark)
    return urls.judge_urls(read_table(spark, folder, "pages"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return tokens.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark, verbatim or with exchanged values."""
    return benchmark.find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words or more that an earlier one has."""
    left = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components: Jaccard similarity of at least 0.75 over sets of five words."""
    return overlap.similar_documents(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Close copies, of which one is kept: Jaccard similarity of at least 0.85 over sets of three words."""
    return hamming.near_duplicates(read_table(spark, folder, "documents"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Ten hard negatives for each of the five best positives of every hundredth vector, at 30 to 90 hundredths of its score."""
    return negatives.hard_negatives(negatives.whole_vectors(embeddings), F.col("vec_id") % 100 == 0)


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of each document, the run with the most periods, and digests of all runs and of what is left."""
    found = runs.periodic_runs(docs.select("doc_id", "text"))
    rank = "array_max(transform(runs, r -> struct(r.length / r.period AS periods, -r.start AS start, -r.period AS period, r.length AS length)))"
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    top = found.withColumns({"top": F.expr(rank), "runs_sha256": F.sha2(listed, 256), "collapsed_sha256": F.sha2("collapsed", 256)})
    return top.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), "top.length", (-F.col("top.period")).alias("period"),
                      F.expr("1000 * top.length div -top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
