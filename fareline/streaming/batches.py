"""Tables that streams append to, a folder for each batch.

A batch that broke off runs again under its number and replaces its own folder, so nothing is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.store import read_store
from fareline.sources.tables import read_table


def arriving(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a data folder as a stream of the files that it has and gets."""
    # Streams take a table that is a single file only by a pattern; this one fits nothing but the table's name.
    return spark.readStream.schema(read_table(spark, folder, name).schema).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def take_in(rows: DataFrame, root: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand over all rows that arrived since the last call with this ``root``, in numbered batches, and return."""
    query = (rows.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(rows: DataFrame, path: str, batch: int, *parts: str) -> None:
    """Write a batch's folder, within it a folder of few files for each value of the columns ``parts``."""
    rows = rows.hint("rebalance", *parts) if parts else rows
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*parts).parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches, with their number in ``batch``; no rows where none has been written."""
    stored = read_store(spark, path)
    return spark.createDataFrame([], f"{schema}, batch int") if stored is None else stored
