"""Positions and ranks in the order of a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sorted_parts(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows dealt into sorted ranges, with the range's number ``part`` and the row's place in it, ``within``.

    Write the result before using it further: another run may cut the ranges elsewhere.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # its lower bits count a partition's rows
    return df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({"part": F.spark_partition_id(), "within": place})


def with_position(parts: DataFrame) -> DataFrame:
    """Replace ``part`` and ``within`` of written :func:`sorted_parts` by ``position``, from 1, and the row count ``n``."""
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    # One row per range.
    starts = sizes.select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"), F.sum("size").over(Window.partitionBy()).alias("n")
    )
    return parts.join(F.broadcast(starts), "part").withColumn("position", F.col("start") + F.col("within") + 1).drop("part", "within", "start")


def with_running_count(parts: DataFrame) -> DataFrame:
    """Add ``up_to`` to (slot, value, cnt, part) rows: how many rows hold a value of its column up to this one, within its range."""
    in_range = Window.partitionBy("slot", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.withColumn("up_to", F.sum("cnt").over(in_range))


def mean_ranks(counts: DataFrame) -> DataFrame:
    """(slot, value, cnt, rank) from written :func:`with_running_count` rows, one per value of a column.

    Equal values share the mean of the places they take. A range starts behind the totals of those
    before it; its values were put in order before they were written.
    """
    held = counts.groupBy("slot", "part").agg(F.max("up_to").alias("held"))
    starts = held.select("slot", "part", (F.sum("held").over(Window.partitionBy("slot").orderBy("part")) - F.col("held")).alias("start"))
    # One row per column and range.
    return counts.join(F.broadcast(starts), ["slot", "part"]).select("slot", "value", "cnt", (F.col("start") + F.col("up_to") - (F.col("cnt") - 1) / 2).alias("rank"))
