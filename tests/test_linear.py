"""Jobs that solve many linear fits from one pass, against NumPy and on data with a known rule."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.distributions import f_upper_tail
from sharecast.operators.linear import least_squares, penalized
from sharecast.operators.moments import moments_by, total
from sharecast.plans import linear
from tests.planted import planted_articles, write_articles


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_articles(spark, planted_articles(), tmp_path_factory.mktemp("planted"))


def _design(rows, slots):
    return np.column_stack([np.ones(len(rows)), rows[slots].to_numpy(float)])


@pytest.fixture(scope="module")
def uneven(spark):
    """Columns of very different size, one of them constant, in four parts; null is a part too."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3)) * [1, 1e6, 1e-3] + [5, 1e7, 0]
    rows = [(None if i % 4 == 3 else i % 4, *map(float, v), 2.0, float(v[0] - v[1] / 1e6 + rng.normal())) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "part int, a double, b double, c double, k double, y double")


def test_moments_of_parts_add_up_to_those_of_the_whole(uneven):
    names = ["a", "b", "c", "k", "y"]
    parts = moments_by(uneven, names, F.col("part"))
    whole, values = total(parts.values(), names), uneven.select(names).toPandas().to_numpy()
    assert set(parts) == {None, 0, 1, 2} and whole.n == len(values)
    spread = values - values.mean(0)
    assert whole.mean == pytest.approx(values.mean(0)) and whole.products == pytest.approx(spread.T @ spread, rel=1e-9, abs=1e-6)


def test_least_squares_and_its_error_equal_numpy(uneven):
    moments = total(moments_by(uneven, ["a", "b", "c", "k", "y"], F.lit(1)).values(), ["a", "b", "c", "k", "y"])
    fit, rows = least_squares(moments, ["a", "b", "c", "k"], "y"), uneven.toPandas()
    design = _design(rows, ["a", "b", "c"])
    expected, (error,), *_ = np.linalg.lstsq(design, rows.y, rcond=None)
    assert [fit.intercept, *fit.coefficients] == pytest.approx([*expected, 0.0], rel=1e-7)
    assert fit.squared_error(moments, "y") == pytest.approx(error)


@pytest.mark.parametrize("l1_share", [0.0, 0.4, 1.0])
def test_penalized_fit_is_a_minimum(uneven, l1_share):
    names, penalty = ["a", "b", "c"], 0.3
    moments = total(moments_by(uneven, [*names, "y"], F.lit(1)).values(), [*names, "y"])
    rows = uneven.toPandas()
    x, y = rows[names].to_numpy() / rows[names].std(ddof=0).to_numpy(), rows.y / rows.y.std(ddof=0)

    def objective(fit):
        weights = fit.coefficients * rows[names].std(ddof=0).to_numpy() / rows.y.std(ddof=0)
        left = (y - y.mean()) - (x - x.mean(0)) @ weights
        return (left**2).mean() / 2 + penalty / rows.y.std(ddof=0) * (l1_share * abs(weights).sum() + (1 - l1_share) * (weights**2).sum() / 2)

    fit, rng = penalized(moments, names, "y", penalty, l1_share), np.random.default_rng(1)
    best = objective(fit)
    for _ in range(200):
        nudged = type(fit)(fit.slots, fit.intercept, fit.coefficients * (1 + rng.normal(0, 1e-3, 3)) + rng.normal(0, 1e-9, 3))
        assert objective(nudged) >= best
    assert (fit.coefficients[2] == 0) == (l1_share > 0)  # the slot without influence


def test_significance_tail_is_students_t():
    # The 5 percent point of ten degrees of freedom.
    assert f_upper_tail(2.228139**2, 1.0, 10.0) == pytest.approx(0.05, abs=1e-6)


def test_coefficients_tell_planted_features_from_noise(spark, base):
    got = {r.term: r for r in linear.coefficient_significance(spark, base).collect()}
    assert list(got) == ["intercept", *C.DUMMY_LAYOUT[:-1]]
    rows = linear.complete_articles(spark, base).where("is_train").toPandas()
    numeric = rows[C.NUMERIC_FEATURES].astype(float)
    rows[C.NUMERIC_FEATURES] = (numeric - numeric.mean()) / numeric.std()
    design = _design(rows, C.DUMMY_LAYOUT[:-1])
    inverse = np.linalg.inv(design.T @ design)
    expected = inverse @ design.T @ rows.shares
    noise = ((rows.shares - design @ expected) ** 2).sum() / (len(rows) - 36)
    assert [r.coefficient for r in got.values()] == pytest.approx(expected, rel=1e-6)
    assert [r.std_error for r in got.values()] == pytest.approx(np.sqrt(np.diag(inverse) * noise), rel=1e-6)
    assert all(got[t].p_value < 1e-9 for t in ("num_imgs", "global_subjectivity", "weekday_is_monday"))
    assert got["weekday_is_monday"].coefficient == pytest.approx(400, abs=60)
    assert sum(r.p_value < 0.01 for r in got.values()) <= 7


def test_penalties_are_compared_on_articles_the_fit_never_saw(spark, base, tmp_path):
    rows = linear.penalty_cross_validation(spark, base, str(tmp_path / "model")).collect()
    best = [r for r in rows if r.is_best]
    assert len(rows) == 8 and len(best) == 1 and best[0].cv_rmse == min(r.cv_rmse for r in rows)
    train = linear.complete_articles(spark, base).where("is_train")
    table, errors = train.toPandas(), []
    for fold in range(5):
        inside, outside = (table[(table.bucket % 5 == fold) == side] for side in (True, False))
        spread, slots = outside[C.DUMMY_LAYOUT].std(ddof=0), C.DUMMY_LAYOUT
        x = (outside[slots] - outside[slots].mean()) / spread
        y_spread = outside.shares.std(ddof=0)
        weights = np.linalg.solve(x.T @ x / len(x) + 50 / y_spread * np.eye(36), x.T @ ((outside.shares - outside.shares.mean()) / y_spread) / len(x))
        guess = outside.shares.mean() + ((inside[slots] - outside[slots].mean()) / spread) @ weights * y_spread
        errors.append(math.sqrt(((inside.shares - guess) ** 2).mean()))
    assert {(r.reg_param, r.elastic_net): r.cv_rmse for r in rows}[50.0, 0.0] == pytest.approx(np.mean(errors), rel=1e-9)
    assert PipelineModel.load(str(tmp_path / "model")).transform(train).where("prediction is null").isEmpty()


def test_backtest_never_looks_ahead(spark, base, tmp_path):
    rows = planted_articles()
    later = rows[C.CRAWLED_AT] >= "2025-05-01"
    rows.loc[later, [*C.NUMERIC_FEATURES, C.TARGET]] *= 1000
    changed = {r.month: r for r in linear.monthly_backtest(spark, write_articles(spark, rows, tmp_path)).collect()}
    got = {r.month: r for r in linear.monthly_backtest(spark, base).collect()}
    assert [m.month for m in sorted(got)] == [2, 3, 4, 5, 6, 7, 8]
    for month, r in got.items():
        if month.month < 5:
            assert (changed[month].rmse, changed[month].n_train) == pytest.approx((r.rmse, r.n_train))
        assert r.rmse < 1.6 * 100 < r.baseline_rmse or r.n_train < 300
    assert changed[max(got)].rmse > 100 * got[max(got)].rmse


def test_linear_jobs_on_an_empty_table(spark, tmp_path):
    folder = write_articles(spark, planted_articles(), tmp_path / "full")
    spark.read.parquet(f"{folder}/article_records.parquet").limit(0).write.parquet(str(tmp_path / "none" / "article_records.parquet"))
    none = str(tmp_path / "none")
    assert linear.monthly_backtest(spark, none).isEmpty()
    assert [r.coefficient for r in linear.coefficient_significance(spark, none).collect()] == [None] * 36
    rows = linear.penalty_cross_validation(spark, none).collect()
    assert [r.cv_rmse for r in rows] == [None] * 8 and sum(r.is_best for r in rows) == 1
