"""Regression jobs on the keyed split: least squares and its variants, trees, baselines,
coefficients, batch scoring and saved-model rescoring."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.operators.evaluation import confusion_counts, regression_metrics, weighted_class_metrics
from sharecast.operators.features import DUMMY, INDEXED, FittedFeatures, fit_features
from sharecast.operators.models import BOOSTED, FOREST, GLM, LINEAR, TREE, ModelConfig, bins_for, regressor
from sharecast.plans import inputs as I
from sharecast.plans.tiers import with_tier
from sharecast.session import fresh_dir

OLS = ModelConfig(LINEAR, max_iter=100, reg_param=0.0, elastic_net=0.0)
GLM_GAUSSIAN = ModelConfig(GLM, max_iter=10, reg_param=0.0)
RIDGE = ModelConfig(LINEAR, max_iter=100, reg_param=0.5, elastic_net=0.0)
LASSO = ModelConfig(LINEAR, max_iter=100, reg_param=0.5, elastic_net=1.0)
ONE_TREE = ModelConfig(TREE)
FOREST20 = ModelConfig(FOREST, num_trees=20)
BOOSTED10 = ModelConfig(BOOSTED, max_iter=10)


@dataclass
class FittedRegression:
    features: FittedFeatures
    model: object  # the fitted MLlib model

    def pipeline(self) -> PipelineModel:
        """Feature stages and the model as one pipeline, for saving and scoring."""
        return PipelineModel(stages=list(self.features.model.stages) + [self.model])

    def score(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.features.transform(df))

    def coefficients(self) -> list[tuple[str, float]]:
        """The intercept, then one entry per feature slot used."""
        values = [float(x) for x in self.model.coefficients]
        return [("intercept", float(self.model.intercept)), *zip(self.features.slot_names, values)]

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.coefficients(), "term string, coefficient double")


def fit_regression(rows: DataFrame, cfg: ModelConfig, layout: str, select: bool = False, seed: int = 1) -> FittedRegression:
    """Fit feature stages and one regressor on the training part of ``rows`` (``is_train``)."""
    train = rows.where(F.col("is_train") & F.col(C.TARGET).isNotNull())
    feats = fit_features(train, layout, select)
    est = regressor(cfg, feats.features_col, C.TARGET, seed, bins_for(feats.category_levels()))
    model = est.fit(feats.transform(train))
    return FittedRegression(feats, model)


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """(n_train, n_test, rmse, r2) with the test metrics, in one pass over scored rows."""
    test = regression_metrics(scored, where=~F.col("is_train"), extra={"n_train": F.count_if(F.col("is_train"))})
    return test.select("n_train", F.col("n").alias("n_test"), "rmse", "r2")


def _keyed_fit(spark: SparkSession, base_dir: str, cfg: ModelConfig, layout: str, select: bool = False):
    rows = I.modelling_rows(spark, base_dir)
    return rows, fit_regression(rows, cfg, layout, select)


def linear_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well least squares on the 36-slot dummy layout predicts shares on held-out articles."""
    rows, fitted = _keyed_fit(spark, base_dir, OLS, DUMMY)
    return holdout_metrics(fitted.score(rows))


def mean_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out error of always predicting the training mean of shares."""
    rows = I.modelling_rows(spark, base_dir)
    mean = rows.where(F.col("is_train")).agg(F.avg(C.TARGET)).scalar()
    scored = rows.withColumn("prediction", mean)
    metrics = regression_metrics(scored, where=~F.col("is_train"), extra={"prediction": F.first(F.col("prediction"), ignorenulls=True)})
    return metrics.select(F.col("n").alias("n_test"), "prediction", "rmse", "r2")


def ols_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficients of unpenalized least squares on the 36-slot layout."""
    return _keyed_fit(spark, base_dir, OLS, DUMMY)[1].coefficient_table(spark)


def glm_gaussian_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficients of the gaussian identity-link GLM on the 36-slot layout."""
    return _keyed_fit(spark, base_dir, GLM_GAUSSIAN, DUMMY)[1].coefficient_table(spark)


def ridge_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficients of ridge least squares on the F-test-selected slots."""
    return _keyed_fit(spark, base_dir, RIDGE, DUMMY, select=True)[1].coefficient_table(spark)


def lasso_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficients of lasso least squares on the F-test-selected slots."""
    return _keyed_fit(spark, base_dir, LASSO, DUMMY, select=True)[1].coefficient_table(spark)


def regression_tree_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One depth-5 regression tree on the indexed layout: its size and held-out error."""
    rows, fitted = _keyed_fit(spark, base_dir, ONE_TREE, INDEXED)
    tree = fitted.model
    leaves = (tree.numNodes + 1) // 2  # every split node has two children
    return holdout_metrics(fitted.score(rows)).select(
        "n_train", "n_test", F.lit(tree.depth).alias("depth"), F.lit(leaves).alias("n_leaves"), "rmse", "r2"
    )


def regression_forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty bootstrapped regression trees on the indexed layout: held-out error."""
    rows, fitted = _keyed_fit(spark, base_dir, FOREST20, INDEXED)
    return holdout_metrics(fitted.score(rows))


def boosted_trees_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten boosted regression trees on the indexed layout: held-out error."""
    rows, fitted = _keyed_fit(spark, base_dir, BOOSTED10, INDEXED)
    return holdout_metrics(fitted.score(rows))


def ranked_importances(model, slots: list[str]) -> list[tuple[str, float, int]]:
    """(slot, importance, rank) of a fitted tree model; equal slots rank in their order.

    A slot's importance is its part of the error that the model's splits remove.
    """
    values = model.featureImportances.toArray().tolist()
    ranks = {slot: rank for rank, slot in enumerate(sorted(range(len(slots)), key=lambda i: (-values[i], i)), 1)}
    return [(name, values[i], ranks[i]) for i, name in enumerate(slots)]


def feature_importance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the tree, the forest and the boosted trees rely on each of the 25 features."""
    rows = I.modelling_rows(spark, base_dir).where("is_train")
    feats = fit_features(rows, INDEXED)
    train = feats.transform(rows).select(feats.features_col, C.TARGET).persist()
    report = []
    try:
        for name, cfg in (("tree", ONE_TREE), ("forest", FOREST20), ("boosted", BOOSTED10)):
            model = regressor(cfg, feats.features_col, C.TARGET, I.SPLIT_SEED, bins_for(feats.category_levels())).fit(train)
            report += [(name, *row) for row in ranked_importances(model, feats.slot_names)]
    finally:
        train.unpersist()
    return spark.createDataFrame(report, "model string, feature_name string, importance double, rank int")


def _scored_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complete cleaned row (shares may be null) scored by the held-out least-squares fit."""
    rows = I.modelling_rows(spark, base_dir, require_target=False)
    fitted = fit_regression(rows, OLS, DUMMY)
    return fitted.score(rows).select(C.KEY, C.CRAWLED_AT, "is_train", C.TARGET, "prediction")


def batch_article_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the least-squares prediction of every complete cleaned record; return the written table."""
    path = fresh_dir(spark, "tables", "article_scores")
    _scored_articles(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


def tier_classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares used as a tier classifier: tier of shares against tier of the prediction, on test rows."""
    tiers = I.tiers(spark, base_dir)
    scored = _scored_articles(spark, base_dir).where(~F.col("is_train") & F.col(C.TARGET).isNotNull())
    scored = with_tier(scored, tiers, C.TARGET, "true_tier", None)
    scored = with_tier(scored, tiers, "prediction", "predicted_tier", None)
    return weighted_class_metrics(confusion_counts(scored, "true_tier", "predicted_tier")).select(
        "n", "accuracy", "f1", "precision", "recall", "fpr"
    )


def save_fitted_model(fitted: FittedRegression, path: str) -> str:
    """Write the feature stages and the model as one pipeline."""
    fitted.pipeline().write().save(path)
    return path


def saved_model_rescoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the held-out least-squares pipeline, save it, load it in a new session and score the test rows."""
    rows = I.modelling_rows(spark, base_dir, require_target=False)
    fitted = fit_regression(rows, OLS, DUMMY)
    path = save_fitted_model(fitted, os.path.join(fresh_dir(spark, "models"), "holdout_linear"))
    test_path = fresh_dir(spark, "tables", "test_rows")
    rows.where(~F.col("is_train")).write.parquet(test_path)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    test = fresh.read.parquet(test_path)
    return reloaded.transform(test).select(C.KEY, C.CRAWLED_AT, "prediction")
