"""Continuous ingest of feature files landing in a folder.

Each landed file holds the rows ``(file_name, line_no, line, arrived_at)`` of whole feature
files, so a micro-batch always sees complete files and a file is never half-applied. Each
batch is classified with the batch parser: valid rows are appended to the article table,
rejected lines to the quarantine, and per-file load counts to the audit table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.sources import feed
from sharecast.streaming.sinks import batch_name, read_batches, run_available, write_batch

ARTICLES = "articles"
QUARANTINE = "quarantine"
QUALITY = "file_quality"


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A streaming DataFrame of landed feed lines, oldest files first."""
    return (
        spark.readStream.schema(feed.FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def ingest_batch(batch: DataFrame, batch_id: str, out_dir: str) -> None:
    classified = batch.transform(feed.classify_lines).persist()
    try:
        write_batch(feed.loaded_rows(classified), os.path.join(out_dir, ARTICLES), batch_id)
        write_batch(feed.rejected_lines(classified), os.path.join(out_dir, QUARANTINE), batch_id)
        write_batch(feed.file_quality(classified), os.path.join(out_dir, QUALITY), batch_id)
    finally:
        classified.unpersist()


def run_feed_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int = 100) -> None:
    """Process every file that has landed and not been processed yet; resumable from the checkpoint."""
    writer = (
        feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_name(df, batch_id), out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    run_available(writer)


def ingested_articles(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, ARTICLES), feed.INGEST_SCHEMA)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, QUARANTINE), feed.QUARANTINE_SCHEMA)


def file_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    """Load counts per file, over all batches that held lines of it."""
    counts = read_batches(spark, os.path.join(out_dir, QUALITY), feed.QUALITY_SCHEMA)
    sums = [F.sum(c).cast("bigint").alias(c) for c in counts.columns if c.startswith("n_")]
    return counts.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"), *sums)
