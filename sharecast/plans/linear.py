"""Jobs on least squares that need many fits or more than coefficients.

Each reads the modelling rows once into small matrices (see ``operators.moments``) and solves all of
its fits from them: by fold to choose a penalty, by month to see how a model would have done in the
past, and on all training rows to judge every coefficient.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.expressions import utc_month
from sharecast.operators.cleaning import no_nulls
from sharecast.operators.features import DUMMY
from sharecast.operators.linear import least_squares, penalized, significance
from sharecast.operators.models import LINEAR, ModelConfig
from sharecast.operators.moments import Moments, moments_by, no_moments, total
from sharecast.operators.split import with_keyed_split
from sharecast.plans import inputs as I
from sharecast.plans.regression import fit_regression, save_fitted_model
from sharecast.session import fresh_dir

FOLDS = 5
PENALTIES = [0.5, 50.0, 500.0, 5000.0]
L1_SHARES = [0.0, 1.0]
COLUMNS = [*C.DUMMY_LAYOUT, C.TARGET]
# Without its last flag each weekday is judged against Sunday; articles without a channel are the channels' baseline.
JUDGED_SLOTS = C.DUMMY_LAYOUT[:-1]


def complete_articles(spark: SparkSession, base_dir: str, keep: Callable[[Sequence[str]], Column] = no_nulls,
                      cols: Sequence[str] = COLUMNS) -> DataFrame:
    """Cleaned rows that pass ``keep`` in ``cols``, with their keyed split; one copy serves all jobs."""
    build = lambda: with_keyed_split(I.cleaned(spark, base_dir).where(keep(cols)), C.KEY, I.SPLIT_SEED).select(
        C.KEY, C.CRAWLED_AT, "bucket", "is_train", *COLUMNS)
    return I.shared(spark, base_dir, (I.RECORDS,), f"{keep.__name__}_{len(cols)}", build)


def _mean_fold_error(folds: dict[object, Moments], penalty: float, l1_share: float) -> float | None:
    """Mean over folds of the root mean squared error on the fold after fitting on all others."""
    errors = []
    for fold, held_out in folds.items():
        train = total((m for other, m in folds.items() if other != fold), COLUMNS)
        if train.n:
            fit = penalized(train, C.DUMMY_LAYOUT, C.TARGET, penalty, l1_share)
            errors.append(math.sqrt(fit.squared_error(held_out, C.TARGET) / held_out.n))
    return sum(errors) / len(errors) if errors else None


def penalty_cross_validation(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Cross-validated error of each penalty; the best one is fitted on all training rows and saved.

    The rows of an article share a fold. The saved model is a pipeline with its feature stages, in
    ``model_dir`` (a new folder when not given). Without two folds of training rows there are no
    errors (null) and no model.
    """
    rows = complete_articles(spark, base_dir)
    folds = moments_by(rows.where("is_train"), COLUMNS, F.col("bucket") % FOLDS)
    tried = [(penalty, share, _mean_fold_error(folds, penalty, share)) for penalty in PENALTIES for share in L1_SHARES]
    best = min(tried, key=lambda t: (math.inf if t[2] is None else t[2], -t[0], -t[1]))
    if best[2] is not None:
        model = fit_regression(rows, ModelConfig(LINEAR, max_iter=1000, reg_param=best[0], elastic_net=best[1]), DUMMY)
        save_fitted_model(model, model_dir or os.path.join(fresh_dir(spark, "models"), "best_penalty"))
    return spark.createDataFrame([(*t, t == best) for t in tried], "reg_param double, elastic_net double, cv_rmse double, is_best boolean")


def coefficient_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients with standard error, t and p-value, Sunday being the baseline weekday."""
    rows = complete_articles(spark, base_dir).where("is_train")
    train = total(moments_by(rows, COLUMNS, F.lit(0)).values(), COLUMNS)
    schema = "term string, coefficient double, std_error double, t_value double, p_value double"
    if not train.n:
        return spark.createDataFrame([(term, None, None, None, None) for term in ["intercept", *JUDGED_SLOTS]], schema)
    terms = significance(train, JUDGED_SLOTS, C.TARGET, standardized=C.NUMERIC_FEATURES)
    return spark.createDataFrame([(t.term, t.coefficient, t.std_error, t.t_value, t.p_value) for t in terms], schema)


def monthly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every month but the first: the error of a model fitted on all earlier crawls, beside that of their mean."""
    months = moments_by(complete_articles(spark, base_dir), COLUMNS, utc_month(C.CRAWLED_AT))
    order = sorted(months)
    earlier = accumulate((months[m] for m in order), initial=no_moments(COLUMNS))
    out, y = [], COLUMNS.index(C.TARGET)
    for month, train in zip(order, earlier):
        if train.n:
            test = months[month]
            error = least_squares(train, C.DUMMY_LAYOUT, C.TARGET).squared_error(test, C.TARGET)
            from_mean = test.products[y, y] + test.n * (test.mean[y] - train.mean[y]) ** 2
            out.append((month, train.n, test.n, math.sqrt(error / test.n), math.sqrt(from_mean / test.n)))
    return spark.createDataFrame(out, "month date, n_train bigint, n_test bigint, rmse double, baseline_rmse double")
