"""A linear model of shares that a few extreme records cannot ruin."""

from __future__ import annotations

import os

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.operators.audits import exact_percentiles
from sharecast.operators.cleaning import all_finite
from sharecast.operators.linear import LinearFit, least_squares
from sharecast.operators.moments import moments_by, total
from sharecast.plans.linear import COLUMNS, JUDGED_SLOTS, complete_articles
from sharecast.session import fresh_dir

# Errors beyond this many scales count in proportion instead of squared.
BEND = 1.35


def huber_fit(train: DataFrame, slots: list[str], target: str) -> LinearFit:
    """Least squares for small errors and least absolute error for large ones; the scale is fitted too."""
    assembled = VectorAssembler(inputCols=slots, outputCol="slots").transform(train)
    model = LinearRegression(
        featuresCol="slots", labelCol=target, loss="huber", epsilon=BEND, regParam=0.0, maxIter=2000, tol=1e-12,
    ).fit(assembled)
    return LinearFit(tuple(slots), float(model.intercept), model.coefficients.toArray())


def prediction(fit: LinearFit) -> Column:
    """The fit as a column expression over its slots."""
    out = F.lit(fit.intercept)
    for slot, weight in zip(fit.slots, fit.coefficients.tolist()):
        out = out + F.col(slot) * F.lit(weight)
    return out


def within_training_range(test: DataFrame, train: DataFrame, slots: list[str]) -> DataFrame:
    """Test rows with every slot held between its least and largest training value."""
    ends = train.agg(*[F.min(s).alias(f"low_{s}") for s in slots], *[F.max(s).alias(f"high_{s}") for s in slots]).first()
    return test.withColumns({s: F.least(F.greatest(F.col(s), F.lit(ends[f"low_{s}"])), F.lit(ends[f"high_{s}"])) for s in slots})


def robust_regression(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out mean and median absolute error of the robust fit, of least squares and of the training median.

    The robust model's terms are written to ``model_dir`` (a new folder when not given). Only rows of
    finite numbers take part. Without training rows there are no errors (null) and no model.
    """
    rows = complete_articles(spark, base_dir, all_finite)
    train = rows.where("is_train")
    moments = total(moments_by(train, COLUMNS, F.lit(0)).values(), COLUMNS)
    n_test = rows.where("not is_train").count()
    names = ["robust", "least_squares", "median"]
    schema = "model string, n_train bigint, n_test bigint, mae double, median_error double"
    if not moments.n:
        return spark.createDataFrame([(name, 0, n_test, None, None) for name in names], schema)

    fit = huber_fit(train, JUDGED_SLOTS, C.TARGET)
    terms = [("intercept", fit.intercept), *zip(fit.slots, fit.coefficients.tolist())]
    spark.createDataFrame(terms, "term string, coefficient double").coalesce(1).write.parquet(
        model_dir or os.path.join(fresh_dir(spark, "models"), "robust"))
    median = exact_percentiles(train, C.TARGET, [0.5]).first()["value"]
    predicted = dict(zip(names, [prediction(fit), prediction(least_squares(moments, JUDGED_SLOTS, C.TARGET)), F.lit(median)]))
    test = within_training_range(rows.where("not is_train"), train, JUDGED_SLOTS)
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.abs(F.col(C.TARGET) - p).alias("error")) for m, p in predicted.items()]))
    errors = test.select(pairs.alias("e")).select("e.*")
    means = errors.groupBy("model").agg(F.avg("error").alias("mae"))
    medians = exact_percentiles(errors, "error", [0.5], by=["model"]).select("model", F.col("value").alias("median_error"))
    listed = spark.createDataFrame([(name, moments.n, n_test) for name in names], "model string, n_train bigint, n_test bigint")
    return listed.join(means, "model", "left").join(medians, "model", "left").select("model", "n_train", "n_test", "mae", "median_error")
