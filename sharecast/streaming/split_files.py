"""Ingest of feature files whose lines arrive piece by piece, in any order.

A line can only be read once its file's header is known. Every micro-batch therefore writes the
headers it brought and the lines that still wait, and takes up those that the batch before it left
waiting. All of it lies in tables under the output folder, one partition per batch, so a batch that
runs again after a stop finds exactly what it found the first time.

Of identical lines in a file only the lowest counts, even if a higher one was loaded first; reading
the tables settles that.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.sources import feed
from sharecast.streaming.feed_ingest import ARTICLES, QUARANTINE, feed_stream
from sharecast.streaming.sinks import batch_name, read_batches, run_available, write_batch

HEADERS, WAITING = "headers", "waiting"
ARTICLES_SCHEMA = f"{feed.INGEST_SCHEMA}, line_digest string"


def ingest_lines(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark, name = batch.sparkSession, batch_name(batch, batch_id)
    headers_dir, waiting_dir = os.path.join(out_dir, HEADERS), os.path.join(out_dir, WAITING)
    write_batch(batch.where("line_no = 1"), headers_dir, name)
    headers = read_batches(spark, headers_dir, feed.FEED_SCHEMA).dropDuplicates(["file_name"])
    lines = batch.unionByName(read_batches(spark, waiting_dir, feed.FEED_SCHEMA, only=batch_name(batch, batch_id - 1)))
    write_batch(lines.join(headers, "file_name", "left_anti"), waiting_dir, name)
    classified = feed.classify_lines(lines.join(headers, "file_name", "left_semi"), headers).persist()
    try:
        digest = F.md5("line").alias("line_digest")
        write_batch(classified.where("status = 'loaded'").select(*feed.INGEST_COLUMNS, digest), os.path.join(out_dir, ARTICLES), name)
        write_batch(feed.rejected_lines(classified), os.path.join(out_dir, QUARANTINE), name)
    finally:
        classified.unpersist()


def run_split_file_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 100) -> None:
    """Process every landed piece that was not processed yet; resumable from the checkpoint."""
    run_available(
        feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: ingest_lines(batch, batch_id, out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )


def _lowest_copies(rows: DataFrame, copy: str) -> DataFrame:
    """Of rows of one file that are equal in ``copy``, the one with the lowest line number."""
    lowest = F.min_by(F.struct("*"), "line_no").alias("row")
    return rows.groupBy(F.col("file_name").alias("of_file"), F.col(copy).alias("copy")).agg(lowest).select("row.*")


def ingested_articles(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, os.path.join(out_dir, ARTICLES), ARTICLES_SCHEMA)
    return _lowest_copies(rows, "line_digest").select(*feed.INGEST_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines with their reason; lines still waiting for a header are not among them."""
    return _lowest_copies(read_batches(spark, os.path.join(out_dir, QUARANTINE), feed.QUARANTINE_SCHEMA), "line")
