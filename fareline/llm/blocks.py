"""What blocks of documents tell each other about their n-grams, in packed arrays.

A job over n-grams that made a row of each would shuffle many times its input. Here a block of documents sends each of
its distinct n-grams once, as a few bytes of its hash, to the bucket that the hash's first bits name. The n-grams of a
block stay sorted, so that buckets are runs of them and an answer needs no hashes: it has one value for each n-gram sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_ID = 2**63 - 1  # documents without an id come last


def spread(spark: SparkSession) -> tuple[int, int]:
    """Numbers of blocks and of buckets for the session's shuffle partitions, which follow the size of the data."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return 3 * partitions, 1 << max(0, (partitions - 1).bit_length())


def filled_id() -> Column:
    return F.coalesce("doc_id", F.lit(NULL_ID))


def empty_id(column: str) -> Column:
    return F.when(F.col(column) != NULL_ID, F.col(column))


def bucket_bounds(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins and ends in sorted hashes."""
    bits = np.uint64(buckets.bit_length() - 1)
    firsts = np.arange(buckets, dtype=np.uint64) << (np.uint64(64) - bits) if bits else np.zeros(1, np.uint64)
    return np.append(np.searchsorted(hashes, firsts), len(hashes))


def pack(hashes: np.ndarray, buckets: int, width: int) -> np.ndarray:
    """The first `width` bytes of each hash behind the bits that name its bucket; they keep the order."""
    rest = hashes << np.uint64(buckets.bit_length() - 1)
    return np.ascontiguousarray(rest.byteswap().view(np.uint8).reshape(-1, 8)[:, :width])


def unpack(data: bytes, width: int) -> np.ndarray:
    full = np.zeros((len(data) // width, 8), np.uint8)
    full[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return full.reshape(-1).view(np.uint64).byteswap()


def blocks_by_id(docs: DataFrame, blocks: int) -> DataFrame:
    """Append `block`: documents of a block have smaller ids than those of the next, and blocks are about equal in rows."""
    ends = docs.select(F.percentile_approx(filled_id(), [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0] if blocks > 1 else []
    ends = F.array(*map(F.lit, sorted(set(ends or [])))).cast("array<bigint>")
    return docs.withColumn("block", F.size(F.filter(ends, lambda end: end < filled_id())))


def column(table: pa.Table, name: str) -> pa.Array:
    chunks = table.column(name).chunks
    return pa.concat_arrays(chunks) if chunks else pa.array([], table.schema.field(name).type)
