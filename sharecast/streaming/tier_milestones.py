"""When each article first reached each popularity tier, kept up to date as crawls arrive.

Spark keeps the earliest crawl of every article and tier as the stream's state, in its checkpoint.
There is no watermark: a crawl counts however late it comes, and can only move a milestone earlier.
Each micro-batch writes the milestones that it touched; the table is the earliest of them. The state
grows with the number of articles, so a large stream wants the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.categories import Tier
from sharecast.streaming.sinks import batch_name, read_batches, run_available, write_batch

SCHEMA = "article_id bigint, tier_id int, tier_name string, reached_at timestamp"


def tiers_reached(crawls: DataFrame, tiers: list[Tier]) -> DataFrame:
    """(article_id, tier_id, tier_name, crawled_at) for every tier whose lower bound a crawl's shares meet."""
    shares = F.when(~F.isnan(C.TARGET), F.col(C.TARGET))
    reached = [
        F.when(shares >= (float("-inf") if t.lower is None else t.lower), F.struct(F.lit(t.tier_id).cast("int").alias("tier_id"), F.lit(t.name).alias("tier_name")))
        for t in tiers
    ]
    return crawls.select(C.KEY, C.CRAWLED_AT, F.explode(F.array_compact(F.array(*reached))).alias("tier")).select(C.KEY, "tier.*", C.CRAWLED_AT)


def run_tier_milestones(spark: SparkSession, landing_dir: str, schema, tiers: list[Tier], table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int = 100) -> None:
    """Take in every crawl file that has landed and was not taken in yet; resumable from the checkpoint."""
    crawls = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    earliest = tiers_reached(crawls, tiers).groupBy(C.KEY, "tier_id", "tier_name").agg(F.min(C.CRAWLED_AT).alias("reached_at"))
    run_available(
        earliest.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, table_dir, batch_name(batch, batch_id)))
        .option("checkpointLocation", checkpoint_dir)
    )


def milestones(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per article and tier reached."""
    touched = read_batches(spark, table_dir, SCHEMA)
    return touched.groupBy(C.KEY, "tier_id", "tier_name").agg(F.min("reached_at").alias("reached_at"))
