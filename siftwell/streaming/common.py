"""Shared pieces of the streaming jobs.

Jobs read a folder of arriving parquet files with Structured Streaming. Files are
delivered whole, so a micro-batch never splits a delivery. A micro-batch takes as many
waiting files as make up ``BATCH_BYTES``: each has a fixed cost, so a backlog of many
small deliveries must not take a micro-batch for every few of them. Jobs process each micro-batch in ``foreachBatch``. Spark's
checkpoint keeps the read progress; a ledger of applied batch ids makes a
replayed batch (after a failure between writing and committing) a no-op.
``trigger(availableNow=True)`` runs until the folder is caught up, then stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """The files of a folder in the order of their arrival, by size or else a number of
    files at a time."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(source_dir)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class BatchLedger:
    """Batch ids already applied by a streaming job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def applied(self, batch_id: int) -> bool:
        try:
            return not self.spark.read.parquet(self.path).where(F.col("batch_id") == batch_id).isEmpty()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return False
            raise

    def record(self, batch_id: int) -> None:
        self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode("append").parquet(self.path)


def run_until_caught_up(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    ledger: BatchLedger | None = None,
    output_mode: str = "append",
) -> None:
    """Run ``process`` on every micro-batch until the source is caught up."""

    def guarded(batch: DataFrame, batch_id: int) -> None:
        if ledger is not None and ledger.applied(batch_id):
            return
        process(batch, batch_id)
        if ledger is not None:
            ledger.record(batch_id)

    q = (
        stream.writeStream.foreachBatch(guarded)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
