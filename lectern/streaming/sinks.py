"""Idempotent micro-batch sinks and readers of their tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch"


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing batch N (after ``transform``) to
    ``path``/batch=N. A replayed batch overwrites its own folder only."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    return write


def multi_writer(writers: list[Callable[[DataFrame, int], None]]) -> Callable[[DataFrame, int], None]:
    """Run several batch writers on one micro-batch (the batch is cached once)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for w in writers:
                w(batch, batch_id)
        finally:
            batch.unpersist()
    return write


def run_until_drained(stream: DataFrame, writer: Callable[[DataFrame, int], None],
                      checkpoint: str, output_mode: str = "update", name: str | None = None
                      ) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop.
    Rerunning with the same checkpoint resumes after the last committed batch."""
    w = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(writer).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    return q


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every row written by a batch writer, with its batch number. An output
    with no batch yet reads as an empty frame of ``schema``."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema + f", {BATCH_COLUMN} int")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The current table of an update-mode changelog: for each key, the row
    from the latest batch that touched it."""
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COLUMN))
    return (rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .drop("_r", BATCH_COLUMN))
