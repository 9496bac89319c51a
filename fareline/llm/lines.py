"""Lines that many documents share are kept in one of them.

Only hashes of lines are shuffled: range-partitioned, and sorted by document and position. What comes back for a
document is a bitmap of the lines to keep, from which blocks of 64 kept lines are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\u000b\f\r"
MIN_CHARS, MIN_DOCS = 20, 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: str | Column) -> Column:
    """A text's lines; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case and other letters as they are."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Bitmaps of the lines to keep, for each document that loses lines.

    Lines of at least `min_chars` characters whose key stands in at least `min_docs` documents go, but for those of the
    largest `doc_id`. Returns `doc_id`, `text_hash` (which tells rows that repeat an id apart) and `keep`, a map from a
    block's number to its 64 bits. Rows with the same id count as one document; null ids count as the smallest.
    """
    doc = F.coalesce("doc_id", F.lit(-(2**63)))
    lines = docs.select(doc.alias("doc"), F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of("text")).alias("position", "line"))
    lines = lines.filter(F.octet_length("line") >= min_chars).withColumn("line", line_key(F.col("line"))).filter(F.length("line") >= min_chars)
    hashes = lines.select(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), "doc", "position", "text_hash")
    ranged = hashes.repartitionByRange("h1", "h2", "doc").sortWithinPartitions("h1", "h2", "doc", "position").checkpoint()

    # A document's occurrences of a line lie in one range, so each partial count below is final for its documents.
    firsts = ranged.groupBy("h1", "h2", "doc").agg(F.min("position"))
    shared = firsts.groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc").alias("owner")).filter(F.col("n_docs") >= min_docs)
    dropped = ranged.join(shared, ["h1", "h2"]).filter("doc < owner")
    bits = F.expr("bit_or(shiftleft(1L, position % 64))")
    blocks = dropped.groupBy("doc", "text_hash", F.expr("position div 64").cast("int").alias("block")).agg(F.bitwise_not(bits).alias("bits"))
    maps = blocks.groupBy("doc", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("keep"))
    return maps.select(F.when(F.col("doc") != -(2**63), F.col("doc")).alias("doc_id"), "text_hash", "keep")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Each document with its text rid of lines that a larger `doc_id` keeps, `n_lines` (before) and `n_dropped`.

    A null text becomes empty. Columns of `docs` named like an appended one are replaced, all others stay.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    whole = docs.select(F.struct(*rest).alias("docs"), "text", F.xxhash64("text").alias("text_hash"))
    bitmaps = keep_bitmaps(docs.select("doc_id", "text"), min_chars, min_docs)
    found = whole.join(bitmaps, F.col("docs.doc_id").eqNullSafe(F.col("doc_id")) & (whole.text_hash == bitmaps.text_hash), "left")
    kept = F.expr("""if(keep IS NULL, lines,
        filter(lines, (line, i) -> shiftright(coalesce(keep[i div 64], -1L), i % 64) & 1L = 1L))""")
    split = found.select("docs", "keep", lines_of("text").alias("lines")).withColumn("kept", kept)
    return split.select("docs.*", F.array_join("kept", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))
