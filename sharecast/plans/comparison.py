"""Which differences between the configured regressions are more than chance."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.operators.bootstrap import error_draws
from sharecast.plans.experiments import load_runs, test_set_predictions


def squared_errors_by_article(predictions: DataFrame, runs: list[str]) -> DataFrame:
    """(article_id, n, one column per run): rows of each article and each run's sum of squared errors on them."""
    error = F.pow(F.col(C.TARGET) - F.col("prediction"), 2)
    of_run = [F.sum(F.when(F.col("run_id") == r, error).otherwise(0.0)).alias(r) for r in runs]
    return predictions.groupBy(C.KEY).agg(F.count_if(F.col("run_id") == runs[0]).alias("n"), *of_run)


def difference_intervals(predictions: DataFrame, runs: list[str]) -> DataFrame:
    """(run_a, run_b, difference, low, high) for every two runs: test rmse of a minus that of b, with its 95% interval.

    Without test rows all three figures are null.
    """
    runs = sorted(runs)
    errors = error_draws(squared_errors_by_article(predictions, runs), runs, C.KEY)
    out = []
    for a, b in combinations(range(len(runs)), 2):
        apart = errors[:, a] - errors[:, b]
        if np.isnan(apart[0]):
            out.append((runs[a], runs[b], None, None, None))
        else:
            ends = np.quantile(apart[1:], [0.025, 0.975], method="inverted_cdf")
            out.append((runs[a], runs[b], float(apart[0]), *ends.tolist()))
    return predictions.sparkSession.createDataFrame(out, "run_a string, run_b string, difference double, low double, high double")


def model_difference_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The intervals for the configured regressions on the keyed split's test articles."""
    runs = [r.run_id for r in load_runs(spark, base_dir) if r.task == "regression"]
    return difference_intervals(test_set_predictions(spark, base_dir), runs)
