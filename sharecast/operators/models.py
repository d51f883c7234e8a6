"""Estimators of the analysis, configured the way its runs use them.

All fitting is MLlib's distributed training: least squares aggregates the normal equations in
one pass, trees aggregate split statistics level by level, logistic regression aggregates a
gradient per iteration. Every estimator gets an explicit seed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)

LINEAR = "linear"
GLM = "glm_gaussian"
TREE = "tree"
FOREST = "forest"
BOOSTED = "boosted"
LOGISTIC = "logistic"
MAJORITY = "majority"

TREE_DEPTH = 5
DEFAULT_BINS = 32


@dataclass(frozen=True)
class ModelConfig:
    """One estimator configuration (a row of the experiment grid)."""

    model: str
    task: str = "regression"
    max_iter: int | None = None
    reg_param: float | None = None
    elastic_net: float | None = None
    num_trees: int | None = None


def regressor(cfg: ModelConfig, features_col: str, label: str, seed: int, max_bins: int = DEFAULT_BINS):
    """An unfitted regression estimator for the configuration."""
    reg = cfg.reg_param or 0.0
    enet = cfg.elastic_net or 0.0
    if cfg.model == LINEAR:
        # The normal-equation solver is exact for least squares and ridge; L1 needs OWL-QN.
        solver = "normal" if enet == 0.0 else "l-bfgs"
        return LinearRegression(
            featuresCol=features_col,
            labelCol=label,
            maxIter=cfg.max_iter or 100,
            regParam=reg,
            elasticNetParam=enet,
            solver=solver,
            standardization=True,
            tol=1e-6,
        )
    if cfg.model == GLM:
        return GeneralizedLinearRegression(
            featuresCol=features_col, labelCol=label, family="gaussian", link="identity",
            maxIter=cfg.max_iter or 10, regParam=reg,
        )
    if cfg.model == TREE:
        return DecisionTreeRegressor(
            featuresCol=features_col, labelCol=label, maxDepth=TREE_DEPTH, maxBins=max_bins, seed=seed
        )
    if cfg.model == FOREST:
        return RandomForestRegressor(
            featuresCol=features_col, labelCol=label, numTrees=cfg.num_trees or 20, maxDepth=TREE_DEPTH,
            maxBins=max_bins, featureSubsetStrategy="onethird", seed=seed,
        )
    if cfg.model == BOOSTED:
        return GBTRegressor(
            featuresCol=features_col, labelCol=label, maxIter=cfg.max_iter or 10, stepSize=0.1,
            maxDepth=TREE_DEPTH, maxBins=max_bins, lossType="squared", subsamplingRate=1.0, seed=seed,
        )
    raise ValueError(f"unknown regression model {cfg.model!r}")


def classifier(cfg: ModelConfig, features_col: str, label: str, seed: int, max_bins: int = DEFAULT_BINS):
    """An unfitted tier classifier for the configuration."""
    if cfg.model == LOGISTIC:
        return LogisticRegression(
            featuresCol=features_col, labelCol=label, maxIter=cfg.max_iter or 10,
            regParam=cfg.reg_param or 0.0, elasticNetParam=cfg.elastic_net or 0.0, family="multinomial",
        )
    if cfg.model == FOREST:
        return RandomForestClassifier(
            featuresCol=features_col, labelCol=label, numTrees=cfg.num_trees or 10, maxDepth=TREE_DEPTH,
            maxBins=max_bins, impurity="gini", featureSubsetStrategy="sqrt", seed=seed,
        )
    raise ValueError(f"unknown classification model {cfg.model!r}")


def bins_for(levels: int) -> int:
    """maxBins wide enough for the widest categorical slot."""
    return max(DEFAULT_BINS, levels)
