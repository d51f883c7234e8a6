"""Idempotent per-micro-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """A name for one micro-batch that no other stream shares.

    Batch numbers start at 0 with every checkpoint, so the id that Spark gives a stream and keeps in its
    checkpoint is part of the name: a replayed batch replaces its own output, and never that of another
    stream, or of an earlier one whose checkpoint lay at the same path.
    """
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Write ``df`` as the partition of one batch, replacing that partition if it exists."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(str(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark, path: str, schema: str, only: str | None = None) -> DataFrame:
    """Everything written so far, or by one batch, without the batch column; empty when nothing was."""
    try:
        df = spark.read.parquet(path)
    except Exception as err:  # the folder holds no batch yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    if only is not None:
        df = df.where(F.col(BATCH_COLUMN) == only)
    return df.drop(BATCH_COLUMN).select(*[f.split()[0] for f in schema.split(", ")])


def run_available(query_builder) -> None:
    """Start a stream that processes every file available now, then wait for it to finish."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
