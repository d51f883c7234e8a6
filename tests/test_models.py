"""Model operators on a planted signal built here, and against closed forms."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from sharecast.operators.evaluation import regression_metrics
from sharecast.operators.split import with_keyed_split
from sharecast.operators.models import BOOSTED, FOREST, GLM, LINEAR, TREE, ModelConfig, regressor


@pytest.fixture(scope="module")
def planted(spark):
    """3,000 seeded rows: y = 3a - 2b + 4[c] + noise, with a noise column and a constant."""
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        a, b, z = rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)
        c = 1.0 if rnd.random() < 0.3 else 0.0
        rows.append((i, a, b, z, 1.0, c, 3 * a - 2 * b + 4 * c + rnd.gauss(0, 1)))
    df = spark.createDataFrame(rows, "id long, a double, b double, z double, k double, c double, shares double")
    return VectorAssembler(inputCols=["a", "b", "z", "c"], outputCol="features").transform(df).cache()


def _fit(cfg, df):
    return regressor(cfg, "features", "shares", seed=3).fit(df)


def test_least_squares_recovers_the_weights(planted):
    model = _fit(ModelConfig(LINEAR, max_iter=100, reg_param=0.0, elastic_net=0.0), planted)
    w = list(model.coefficients)
    assert w[0] == pytest.approx(3, abs=0.1) and w[1] == pytest.approx(-2, abs=0.1) and w[3] == pytest.approx(4, abs=0.15)


def test_least_squares_matches_numpy(planted):
    pdf = planted.select("a", "b", "z", "c", "shares").toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf[["a", "b", "z", "c"]].to_numpy()])
    beta, *_ = np.linalg.lstsq(X, pdf["shares"].to_numpy(), rcond=None)
    model = _fit(ModelConfig(LINEAR, max_iter=100, reg_param=0.0, elastic_net=0.0), planted)
    assert model.intercept == pytest.approx(beta[0], abs=1e-6)
    assert list(model.coefficients) == pytest.approx(list(beta[1:]), abs=1e-6)


def test_gaussian_glm_equals_least_squares(planted):
    ols = _fit(ModelConfig(LINEAR, max_iter=100, reg_param=0.0, elastic_net=0.0), planted)
    glm = _fit(ModelConfig(GLM, max_iter=10, reg_param=0.0), planted)
    assert list(glm.coefficients) == pytest.approx(list(ols.coefficients), abs=1e-6)
    assert glm.intercept == pytest.approx(ols.intercept, abs=1e-6)


def _one_feature(spark):
    rnd = random.Random(5)
    rows = [(x, 2.5 * x + rnd.gauss(0, 1)) for x in (rnd.gauss(0, 2) for _ in range(2000))]
    df = spark.createDataFrame(rows, "x double, shares double")
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    pdf = df.select("x", "shares").toPandas()
    b = np.cov(pdf.x, pdf.shares, ddof=0)[0, 1] / np.var(pdf.x)
    return df, b, float(np.std(pdf.x)), float(np.std(pdf.shares))


def test_ridge_and_lasso_match_the_one_feature_formulas(spark):
    df, b, sx, sy = _one_feature(spark)
    ridge = _fit(ModelConfig(LINEAR, max_iter=100, reg_param=0.5, elastic_net=0.0), df)
    lasso = _fit(ModelConfig(LINEAR, max_iter=100, reg_param=0.5, elastic_net=1.0), df)
    assert ridge.coefficients[0] == pytest.approx(b / (1 + 0.5 / sy), rel=1e-4)
    assert lasso.coefficients[0] == pytest.approx(math.copysign(max(abs(b) - 0.5 / sx, 0.0), b), rel=1e-3)


@pytest.mark.parametrize("model", [TREE, FOREST, BOOSTED])
def test_trees_beat_the_mean_and_stay_in_range(planted, model):
    cfg = ModelConfig(model, num_trees=20 if model == FOREST else None, max_iter=10 if model == BOOSTED else None)
    split = with_keyed_split(planted, "id", seed=2)
    train, test = split.where("is_train"), split.where("NOT is_train")
    fitted = _fit(cfg, train)
    scored = fitted.transform(test)
    r2 = regression_metrics(scored).collect()[0].r2
    assert r2 > 0.5
    if model in (TREE, FOREST):
        lo, hi = train.agg(F.min("shares"), F.max("shares")).first()
        p_lo, p_hi = scored.agg(F.min("prediction"), F.max("prediction")).first()
        assert lo <= p_lo and p_hi <= hi
    if model == TREE:
        assert fitted.depth <= 5 and (fitted.numNodes + 1) // 2 <= 32
