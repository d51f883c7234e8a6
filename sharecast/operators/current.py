"""The current-article table: one row per page address, newest crawl winning.

A crawl is summarised per key into a mergeable state:

    url, article_id (smallest), first_crawled_at (earliest), last_crawled_at (latest),
    shares at the latest crawl (largest non-null on ties), feed_at_last (a feed row holds the
    latest crawl), n_records (rows merged).

Merging two states takes minima, maxima of (crawl time, value) pairs and a sum, so the result
does not depend on arrival order: a late row can never replace a newer crawl. Every aggregate
is algebraic, so Spark pre-aggregates on the map side and a page crawled millions of times
costs one row per task before the shuffle.

The table is stored as partial states partitioned by batch id. Writing a batch replaces only
its own partition, so re-running a batch (or replaying a streaming micro-batch) changes nothing;
reading folds the partitions with the same merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.functions.expressions import trimmed

STATE_COLUMNS = ["url", "article_id", "first_crawled_at", "last_crawled_at", "shares", "feed_at_last", "n_records"]


def crawl_state(rows: DataFrame, url: Column | str = "url", crawled_at: str = "crawled_at",
                article_id: Column | None = None, is_feed: bool = False) -> DataFrame:
    """Summarise crawl rows into one state row per trimmed url (null urls are skipped)."""
    key = trimmed(url)
    art = article_id if article_id is not None else (F.col("article_id") if "article_id" in rows.columns else F.lit(None).cast("bigint"))
    keyed = rows.select(
        key.alias("url"), art.alias("article_id"), F.col(crawled_at).alias("crawled_at"),
        F.col("shares").cast("double").alias("shares"), F.lit(is_feed).alias("is_feed"),
    ).where(F.col("url").isNotNull())
    return keyed.groupBy("url").agg(
        F.min("article_id").alias("article_id"),
        F.min("crawled_at").alias("first_crawled_at"),
        F.max("crawled_at").alias("last_crawled_at"),
        F.max(F.struct("crawled_at", "shares"))["shares"].alias("shares"),
        F.max(F.struct("crawled_at", "is_feed"))["is_feed"].alias("feed_at_last"),
        F.count(F.lit(1)).alias("n_records"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Fold any number of state rows per url into one."""
    return states.groupBy("url").agg(
        F.min("article_id").alias("article_id"),
        F.min("first_crawled_at").alias("first_crawled_at"),
        F.max("last_crawled_at").alias("last_crawled_at"),
        F.max(F.struct("last_crawled_at", "shares"))["shares"].alias("shares"),
        F.max(F.struct("last_crawled_at", "feed_at_last"))["feed_at_last"].alias("feed_at_last"),
        F.sum("n_records").cast("bigint").alias("n_records"),
    )


def content_name(rows: DataFrame) -> str:
    """A name that any table with the same rows shares, whatever their order, and no other."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return "load-{n}-{digest}".format(**rows.agg(F.count(F.lit(1)).alias("n"), digest.alias("digest")).first().asDict())


class CurrentArticles:
    """A current-article table stored under ``path`` as per-batch partial states."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def merge(self, state: DataFrame, batch_id: str) -> None:
        """Upsert one batch's states; writing the same batch id again replaces it (idempotent)."""
        (
            state.select(*STATE_COLUMNS)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def compacted(self, path: str) -> CurrentArticles:
        """The same table in a new folder, with one state per url instead of one per url and batch.

        Batches merged so far become one and can no longer be replaced in the new table.
        """
        compact = CurrentArticles(self.spark, path)
        compact.merge(self.read(), "compacted")
        return compact

    def states(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def read(self) -> DataFrame:
        """The current table: one folded row per url."""
        return merge_states(self.states().select(*STATE_COLUMNS))
