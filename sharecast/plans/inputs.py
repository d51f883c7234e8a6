"""The inputs that many jobs share: the raw records, the cleaned table and the modelling rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.categories import FlagGroup, Tier, load_flag_groups, load_tiers
from sharecast.operators.cleaning import cast_to_int, clean_articles, complete_rows
from sharecast.operators.features import with_categories
from sharecast.operators.split import with_keyed_split
from sharecast.session import intermediate_dir, is_kept
from sharecast.sources import feed
from sharecast.sources.tables import read_table

RECORDS = "article_records"
FEED = "feed_lines"
TIERS = "popularity_tiers"
FLAG_GROUPS = "flag_groups"
RUNS = "model_runs"

# The analysis's keyed split seed.
SPLIT_SEED = 1


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RECORDS)


def typed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records, repeats kept, with the 28 integer truncations applied."""
    return cast_to_int(records(spark, base_dir))


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_articles(records(spark, base_dir))


def flag_groups(spark: SparkSession, base_dir: str) -> dict[str, FlagGroup]:
    return load_flag_groups(read_table(spark, base_dir, FLAG_GROUPS))


def tiers(spark: SparkSession, base_dir: str) -> list[Tier]:
    return load_tiers(read_table(spark, base_dir, TIERS))


def complete_cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows with no null feature and their decoded categories; one copy serves all jobs."""
    build = lambda: with_categories(complete_rows(cleaned(spark, base_dir), C.FEATURES), flag_groups(spark, base_dir))
    return shared(spark, base_dir, (RECORDS, FLAG_GROUPS), "complete_cleaned", build)


def modelling_rows(spark: SparkSession, base_dir: str, require_target: bool = True, seed: int | None = SPLIT_SEED) -> DataFrame:
    """Cleaned rows with no null feature (and target), decoded categories and, with a seed, the keyed split.

    The fits and audits that follow read a compact, de-duplicated table instead of running the
    cleaning again, and the optimizer starts from a short plan.
    """
    rows = complete_cleaned(spark, base_dir)
    if require_target:
        rows = rows.where(F.col(C.TARGET).isNotNull())
    return rows if seed is None else with_keyed_split(rows, C.KEY, seed)


def loaded_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of all valid feed lines; one copy serves all jobs."""
    build = lambda: feed.loaded_rows(feed.classify_lines(read_table(spark, base_dir, FEED)))
    return shared(spark, base_dir, (FEED,), "loaded_feed", build)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage (and the optimizer's work on a long plan) before iterative fitting, and
    survives lost executors: later stages re-read the written files instead of recomputing.
    """
    spark = df.sparkSession
    path = intermediate_dir(spark, "tables", name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_copies: dict[tuple, str] = {}


def _state(spark: SparkSession, base_dir: str, table: str) -> tuple:
    """Changes whenever a file of the table is added, removed or written anew."""
    files = read_table(spark, base_dir, table).select("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size").distinct()
    return tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


def shared(spark: SparkSession, base_dir: str, tables: Sequence[str], name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """What ``build`` gives, written once for as long as the process runs and the tables it reads stay as they are."""
    key = (spark.sparkContext.applicationId, base_dir, name, *(_state(spark, base_dir, t) for t in tables))
    path = _copies.get(key)
    if path is None or not is_kept(path):
        path = intermediate_dir(spark, "tables", name)
        build().write.parquet(path)
        _copies[key] = path
    return spark.read.parquet(path)
