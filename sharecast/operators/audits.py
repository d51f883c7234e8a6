"""Data-quality audits and profiles. Each audit is one aggregate pass over the table, however many
columns it covers, and returns a small tidy DataFrame (one row per column or per group)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_BLOCKS = 200


def _unpivot_structs(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def table_shape(df: DataFrame) -> DataFrame:
    """(n_rows, n_cols)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_cols", F.lit(len(df.columns)))


def null_audit(df: DataFrame) -> DataFrame:
    """(column_name, dtype, n_null) for every column. NaN is a value, not null."""
    fields = df.schema.fields
    wide = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    return _unpivot_structs(
        wide,
        [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
                F.col(f"c{i}").alias("n_null"),
            )
            for i, f in enumerate(fields)
        ],
    )


def zero_audit(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, n_zero): values equal to 0 (-0.0 included, null excluded)."""
    wide = df.agg(*[F.count_if(F.col(c) == 0).alias(f"c{i}") for i, c in enumerate(cols)])
    return _unpivot_structs(
        wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_zero")) for i, c in enumerate(cols)]
    )


def threshold_audit(df: DataFrame, col: str, below: int = 10) -> DataFrame:
    """(column_name, threshold, n_below, n_zero, n_at) for one column."""
    c = F.col(col)
    return df.agg(
        F.count_if(c < below).alias("n_below"),
        F.count_if(c == 0).alias("n_zero"),
        F.count_if(c == below).alias("n_at"),
    ).select(F.lit(col).alias("column_name"), F.lit(below).alias("threshold"), "n_below", "n_zero", "n_at")


def describe_column(df: DataFrame, col: str) -> DataFrame:
    """(n, mean, stddev, min, max) of one column; stddev is the sample deviation (null for n < 2).

    NaN is a value: it makes mean and stddev NaN and is the largest value.
    """
    c = F.col(col).cast("double")
    return df.agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, n, n_null, n_zero, mean, stddev, min, max) per column, in one pass."""
    aggs = []
    for i, name in enumerate(cols):
        c = F.col(name).cast("double")
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(c.isNull()).alias(f"u{i}"),
            F.count_if(c == 0).alias(f"z{i}"),
            F.avg(c).alias(f"m{i}"),
            F.stddev_samp(c).alias(f"s{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    return _unpivot_structs(
        wide,
        [
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"n{i}").alias("n"),
                F.col(f"u{i}").alias("n_null"),
                F.col(f"z{i}").alias("n_zero"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, name in enumerate(cols)
        ],
    )


def exact_percentiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """(*by, p, value): the smallest value with at least p*n values <= it (position ceil(p*n)).

    Null values are ignored; a group with no value gives null percentiles.
    """
    v = F.col(col).cast("double")
    counts = df.where(v.isNotNull()).groupBy(*by, v.alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    return percentiles_of_counts(counts, probs, by)


def percentiles_of_counts(counts: DataFrame, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """:func:`exact_percentiles` of values that come as (*by, value, cnt).

    Values are cut into blocks of neighbours. Block totals say which block holds each percentile, and
    only a block's own values are put in order, so no task sorts them all.
    """
    by = list(by)
    # One row of edges; they only balance the blocks, so approximate ones do.
    edges = counts.agg(F.percentile_approx("value", [i / VALUE_BLOCKS for i in range(1, VALUE_BLOCKS)]).alias("edges"))
    blocked = counts.crossJoin(edges).select(
        *by, "value", "cnt", F.size(F.filter("edges", lambda edge: edge <= F.col("value"))).alias("block")
    )
    totals = blocked.groupBy(*by, "block").agg(F.sum("cnt").alias("held"))
    up_to = F.sum("held").over(Window.partitionBy(*by).orderBy("block"))
    totals = totals.withColumns({"up_to": up_to, "n": F.sum("held").over(Window.partitionBy(*by))})
    wanted = totals.select(
        *[F.col(c).alias(f"wanted_{c}") for c in [*by, "block"]], "up_to", "n", (F.col("up_to") - F.col("held")).alias("before"),
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
    ).withColumn("position", F.greatest(F.lit(1), F.ceil(F.col("p") * F.col("n") - F.lit(1e-9))))
    wanted = wanted.where("before < position and position <= up_to")
    in_block = Window.partitionBy(*by, "block").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(c).eqNullSafe(F.col(f"wanted_{c}")) for c in [*by, "block"]]
    picked = (
        blocked.withColumn("cum", F.sum("cnt").over(in_block))
        .join(wanted, same)
        .where(F.col("before") + F.col("cum") >= F.col("position"))
        .groupBy(*by, "p")
        .agg(F.min("value").alias("value"))
    )
    if by:
        return picked
    # With no group, still return one row per p when there is no value at all.
    grid = counts.sparkSession.createDataFrame([(float(p),) for p in probs], "p double")
    return grid.join(picked, "p", "left").select("p", "value")


def approx_percentiles(col: str, probs: Sequence[float], accuracy: int = 10_000) -> Column:
    """An aggregate giving the array of approximate percentiles (rank error about n/accuracy)."""
    return F.percentile_approx(F.col(col).cast("double"), [float(p) for p in probs], accuracy)


def duplicate_counts(df: DataFrame, key: str, url_key: Column) -> DataFrame:
    """(key, url, n_rows) per distinct row: what :func:`duplicate_profile` is made from.

    Counting is a partial aggregate, so a key that holds a large share of the rows is pre-counted on
    each map task instead of landing in one reducer.
    """
    distinct = df.withColumn("_url", url_key).groupBy(*df.columns, "_url").agg(F.count(F.lit(1)).alias("n_rows"))
    return distinct.select(F.col(key).alias("key"), F.col("_url").alias("url"), "n_rows")


def duplicate_profile(counts: DataFrame) -> DataFrame:
    """(n_rows, n_distinct_rows, n_repeated, n_articles, n_urls, top_article_id, top_article_rows) from written counts."""
    per_key = counts.groupBy("key").agg(F.sum("n_rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    # Of the most frequent keys the smallest, as the order of equal structs would take the largest.
    top = F.max_by(F.struct("key", "rows"), F.struct("rows", (-F.col("key")).alias("smallest"))).alias("top")
    totals = per_key.agg(F.sum("rows").alias("n_rows"), F.sum("distinct_rows").alias("n_distinct_rows"), F.count(F.lit(1)).alias("n_articles"), top)
    n_urls = counts.where("url is not null").agg(F.count_distinct("url")).scalar()
    rows, distinct = (F.coalesce(c, F.lit(0)) for c in ("n_rows", "n_distinct_rows"))
    return totals.select(
        rows.alias("n_rows"), distinct.alias("n_distinct_rows"), (rows - distinct).alias("n_repeated"), "n_articles", n_urls.alias("n_urls"),
        F.col("top.key").alias("top_article_id"), F.col("top.rows").alias("top_article_rows"),
    )


def content_audit(df: DataFrame, zero_cols: Sequence[str]) -> DataFrame:
    """One row with the row count ``n_rows``, ``nulls`` per column and ``zeros`` of ``zero_cols``, in one pass."""
    nulls = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("dtype"),
                      F.count_if(F.col(f.name).isNull()).alias("n_null")) for f in df.schema.fields]
    zeros = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c) == 0).alias("n_zero")) for c in zero_cols]
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*nulls).alias("nulls"), F.array(*zeros).alias("zeros"))
