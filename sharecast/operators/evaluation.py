"""Model metrics as one-row (or small) DataFrames, each computed in one aggregate pass.

Regression: RMSE and R^2 on scored rows. Classification: weighted accuracy, F1, precision,
recall (= TPR) and FPR from confusion counts, where class k has n_k true rows, p_k predicted
rows, tp_k correct rows and weight w_k = n_k / n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(
    scored: DataFrame,
    label: str = "shares",
    prediction: str = "prediction",
    where: Column | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """(n, rmse, r2) over scored rows (optionally those matching ``where``), in one aggregate.

    r2 = 1 - SSE/SST with SST about the mean of the scored labels; null when SST is 0.
    SST comes from ``var_pop`` * n, which Spark merges stably across partitions. ``extra``
    adds more aggregates to the same pass.
    """
    keep = where if where is not None else F.lit(True)
    y = F.when(keep, F.col(label))
    err2 = F.when(keep, F.pow(F.col(label) - F.col(prediction), 2))
    extra = extra or {}
    agg = scored.agg(
        F.count(y).alias("n"),
        F.sum(err2).alias("sse"),
        F.var_pop(y).alias("var_y"),
        *[c.alias(name) for name, c in extra.items()],
    )
    return agg.select(
        *extra.keys(),
        "n",
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"),
        F.when(F.col("var_y") * F.col("n") > 0, F.lit(1.0) - F.col("sse") / (F.col("var_y") * F.col("n"))).alias("r2"),
    )


def confusion_counts(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """(true, predicted, n) for every pair that occurs; a partial + final hash aggregate."""
    return scored.groupBy(F.col(label).alias("true_class"), F.col(prediction).alias("pred_class")).agg(
        F.count(F.lit(1)).alias("n")
    )


def weighted_class_metrics(confusion: DataFrame) -> DataFrame:
    """(n, accuracy, f1, precision, recall, tpr, fpr) from confusion counts.

    precision of a never-predicted class is 0; fpr of a class holding every row is 0.
    """
    # Every count goes to its true and to its predicted class, so the counts are read (and the rows
    # behind them scored) once.
    correct = F.when(F.col("true_class").eqNullSafe(F.col("pred_class")), F.col("n")).otherwise(0)
    entry = lambda cls, n_k, p_k, tp_k: F.struct(F.col(cls).alias("cls"), n_k.alias("n_k"), p_k.alias("p_k"), tp_k.alias("tp_k"))
    none, n = F.lit(0).cast("bigint"), F.col("n")
    entries = F.explode(F.array(entry("true_class", n, none, correct.cast("bigint")), entry("pred_class", none, n, none)))
    sums = confusion.select(entries.alias("e")).groupBy("e.cls").agg(*(F.sum(f"e.{c}").alias(c) for c in ("n_k", "p_k", "tp_k")))
    per_class = sums.where("n_k > 0")
    n = F.sum("n_k").over(_whole())
    w = F.col("n_k") / F.col("n")
    terms = per_class.withColumn("n", n).select(
        "n",
        F.col("tp_k").alias("tp"),
        (w * 2 * F.col("tp_k") / (F.col("n_k") + F.col("p_k"))).alias("f1_k"),
        (w * F.when(F.col("p_k") > 0, F.col("tp_k") / F.col("p_k")).otherwise(F.lit(0.0))).alias("prec_k"),
        (w * F.col("tp_k") / F.col("n_k")).alias("rec_k"),
        (
            w
            * F.when(F.col("n") != F.col("n_k"), (F.col("p_k") - F.col("tp_k")) / (F.col("n") - F.col("n_k"))).otherwise(
                F.lit(0.0)
            )
        ).alias("fpr_k"),
    )
    return terms.agg(
        F.max("n").cast("bigint").alias("n"),
        (F.sum("tp") / F.max("n")).alias("accuracy"),
        F.sum("f1_k").alias("f1"),
        F.sum("prec_k").alias("precision"),
        F.sum("rec_k").alias("recall"),
        F.sum("rec_k").alias("tpr"),
        F.sum("fpr_k").alias("fpr"),
    )


def _whole():
    from pyspark.sql import Window

    # The per-class table has one row per class, so an unpartitioned window is bounded.
    return Window.partitionBy()
