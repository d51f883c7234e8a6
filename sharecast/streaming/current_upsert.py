"""Continuous upsert of crawl records into the current-article table.

Each micro-batch is summarised per trimmed url and merged as its own batch of partial states;
the current table folds them. The merge is order-independent, so records arriving days late
never replace newer crawls, and a replayed micro-batch overwrites its own partition, so no
record is counted twice after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharecast.operators.current import CurrentArticles, crawl_state
from sharecast.streaming.sinks import batch_name, run_available


def run_current_upsert(spark: SparkSession, landing_dir: str, schema, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 100) -> None:
    current = CurrentArticles(spark, table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current.merge(crawl_state(batch), batch_name(batch, batch_id))

    writer = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
    )
    run_available(writer)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return CurrentArticles(spark, table_dir).read().select(
        "url", "article_id", "first_crawled_at", "last_crawled_at", "shares", "n_records"
    )
