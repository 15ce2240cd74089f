"""Shared pieces of the streaming jobs: file streams, batch-keyed sinks, runs.

Every streaming job here reads its table as a file stream (files in arrival
order) and writes through ``foreachBatch`` into :class:`BatchSink` tables.
A sink stores each micro-batch in its own ``batch_id`` partition and writes it
with dynamic partition overwrite, so a batch that Spark replays after a
failure or restart replaces its own earlier attempt instead of adding rows
again: together with the query checkpoint, appends are exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import is_directory, path_exists
from marketlens.sources.tables import table_path

BATCH_COL = "batch_id"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored table ``name`` as a file stream, oldest file first.

    A table stored as a folder of part files streams that folder; a table
    stored as one file streams the files of that name in ``folder``.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder)


class BatchSink:
    """An append-only Parquet table written one micro-batch at a time."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int | str) -> None:
        """Store ``rows`` as batch ``batch_id``, replacing an earlier attempt of it."""
        (rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
         .withColumn(BATCH_COL, F.lit(str(batch_id)))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL)
         .parquet(self.path))

    def read(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        """All stored rows (``batch_id`` kept when ``with_batch``)."""
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COL, T.StringType())])
        if not path_exists(spark, self.path):
            df = spark.createDataFrame([], full)
        else:
            df = spark.read.schema(full).parquet(self.path)
        return df if with_batch else df.drop(BATCH_COL)

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of streaming batches numbered below ``batch_id``, plus end-of-feed flushes before it."""
        df = self.read(spark, with_batch=True)
        return df.filter(batch_number(F.col(BATCH_COL)) < batch_id).drop(BATCH_COL)


def batch_label(batch_id: int, suffix: str = "") -> str:
    """Zero-padded label of a batch partition, so labels sort like batch numbers."""
    return f"{batch_id:012d}{suffix}"


def batch_number(label: F.Column) -> F.Column:
    """The batch number a partition label belongs to."""
    return F.substring(label, 1, 12).cast("bigint")


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None, timeout_s: float | None = None) -> None:
    """Process everything the stream holds now in micro-batches, then stop.

    Uses the ``availableNow`` trigger: the same query can be started again
    later from ``checkpoint`` and continues exactly where it stopped. A stream
    that isn't done after ``timeout_s`` seconds is stopped with a ``TimeoutError``.
    """
    writer = stream.writeStream
    if name:
        writer = writer.queryName(name)
    q = (writer.option("checkpointLocation", checkpoint)
         .foreachBatch(handler)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination(timeout_s)
    late = q.isActive
    if late:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    if late:
        raise TimeoutError(f"stream not caught up after {timeout_s} seconds")
