"""How far the values of two tables lie apart, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharecast.operators.audits import VALUE_BLOCKS


def value_counts(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, n_left, n_right) for every value that is neither null nor NaN."""

    def stacked(df: DataFrame, sides: tuple[int, int]) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]))
        return df.select(pairs.alias("p")).select("p.*", F.lit(sides[0]).alias("left"), F.lit(sides[1]).alias("right"))

    both = stacked(left, (1, 0)).unionByName(stacked(right, (0, 1))).where("value is not null and not isnan(value)")
    return both.groupBy("column_name", "value").agg(F.sum("left").alias("n_left"), F.sum("right").alias("n_right"))


def compare_columns(counts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, n_left, n_right, mean_left, mean_right, distance) from :func:`value_counts`.

    ``distance`` is the largest difference between the two fractions of values up to any number (the
    two-sample Kolmogorov-Smirnov distance), and is exact. Values are cut into blocks of neighbours:
    the totals of the blocks before give each block its start, and only a block's own values are put
    in order, so no task sorts a column. An empty side gives a null mean and distance. ``counts`` is
    read three times and should be a written table.
    """
    spark = counts.sparkSession
    steps = [i / VALUE_BLOCKS for i in range(1, VALUE_BLOCKS)]
    # The edges only balance the blocks, so approximate ones do. One row per column.
    edges = counts.groupBy("column_name").agg(F.percentile_approx("value", steps).alias("edges"))
    blocked = counts.join(F.broadcast(edges), "column_name").withColumn("block", F.size(F.filter("edges", lambda e: e <= F.col("value")))).drop("edges")
    sides = ("left", "right")
    before = Window.partitionBy("column_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    held = blocked.groupBy("column_name", "block").agg(
        *[F.sum(f"n_{s}").alias(f"held_{s}") for s in sides], *[F.sum(F.col("value") * F.col(f"n_{s}")).alias(f"sum_{s}") for s in sides]
    )
    whole = Window.partitionBy("column_name")
    starts = held.select(
        "column_name", "block",
        *[F.coalesce(F.sum(f"held_{s}").over(before), F.lit(0)).alias(f"before_{s}") for s in sides],
        *[F.sum(f"held_{s}").over(whole).alias(f"all_{s}") for s in sides], *[F.sum(f"sum_{s}").over(whole).alias(f"total_{s}") for s in sides],
    )
    up_to = Window.partitionBy("column_name", "block").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    # Blocks are at most VALUE_BLOCKS per column.
    ranked = blocked.withColumns({f"up_to_{s}": F.sum(f"n_{s}").over(up_to) for s in sides}).join(F.broadcast(starts), ["column_name", "block"])
    fraction = {s: F.try_divide(F.col(f"before_{s}") + F.col(f"up_to_{s}"), F.col(f"all_{s}")) for s in sides}
    compared = ranked.groupBy("column_name").agg(
        *[F.max(f"all_{s}").alias(f"n_{s}") for s in sides],
        *[F.try_divide(F.max(f"total_{s}"), F.max(f"all_{s}")).alias(f"mean_{s}") for s in sides],
        F.max(F.abs(fraction["left"] - fraction["right"])).alias("distance"),
    )
    listed = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return listed.join(compared, "column_name", "left").select(
        "column_name", *[F.coalesce(f"n_{s}", F.lit(0)).cast("bigint").alias(f"n_{s}") for s in sides], "mean_left", "mean_right", "distance"
    )
