"""Tier classifiers on the keyed split: multinomial logistic regression and a classification
forest, both on F-test-selected slots, with their metrics, confusion counts and coefficients."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.operators.evaluation import confusion_counts, weighted_class_metrics
from sharecast.operators.features import DUMMY, INDEXED, FittedFeatures, fit_features
from sharecast.operators.models import FOREST, LOGISTIC, ModelConfig, bins_for, classifier
from sharecast.plans import inputs as I
from sharecast.plans.tiers import with_tier

LABEL = "tier_idx"
UNKNOWN_CLASS = "__unknown"
LOGISTIC10 = ModelConfig(LOGISTIC, task="classification", max_iter=10, reg_param=0.0, elastic_net=0.0)
FOREST10 = ModelConfig(FOREST, task="classification", num_trees=10)


@dataclass
class FittedClassifier:
    features: FittedFeatures
    labels: StringIndexerModel
    model: object

    def score(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.features.transform(self.labels.transform(df)))

    @property
    def class_names(self) -> list[str]:
        """Tier name of each class index; the extra last class holds missing or unseen tiers."""
        return list(self.labels.labels) + [UNKNOWN_CLASS]


def fit_label_index(train: DataFrame) -> StringIndexerModel:
    """Tier name -> class index by falling training count, ties by name; missing tiers get an extra class."""
    return StringIndexer(
        inputCol="tier_name", outputCol=LABEL, handleInvalid="keep", stringOrderType="frequencyDesc"
    ).fit(train)


def fit_classifier(rows: DataFrame, cfg: ModelConfig, layout: str, seed: int) -> FittedClassifier:
    """Fit label index, feature stages (with the F-test against shares) and the classifier on training rows."""
    train = rows.where(F.col("is_train"))
    labels = fit_label_index(train)
    feats = fit_features(train, layout, select=True, selection_target=C.TARGET)
    est = classifier(cfg, feats.features_col, LABEL, seed, bins_for(feats.category_levels()))
    model = est.fit(feats.transform(labels.transform(train)))
    return FittedClassifier(feats, labels, model)


def tier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_tier(I.modelling_rows(spark, base_dir), I.tiers(spark, base_dir), id_col=None)


def split_metrics(scored: DataFrame) -> DataFrame:
    """(split, n, accuracy, f1) for the training and the test part."""
    parts = []
    for name, cond in (("train", F.col("is_train")), ("test", ~F.col("is_train"))):
        m = weighted_class_metrics(confusion_counts(scored.where(cond), LABEL, "prediction"))
        parts.append(m.select(F.lit(name).alias("split"), "n", "accuracy", "f1"))
    return parts[0].unionByName(parts[1])


def _keyed_classifier(spark: SparkSession, base_dir: str, cfg: ModelConfig, layout: str):
    rows = tier_rows(spark, base_dir)
    return rows, fit_classifier(rows, cfg, layout, seed=I.SPLIT_SEED)


def logistic_tier_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial logistic regression of the tier on selected dummy-layout slots: train and test scores."""
    rows, fitted = _keyed_classifier(spark, base_dir, LOGISTIC10, DUMMY)
    return split_metrics(fitted.score(rows))


def forest_tier_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-tree classification forest on selected indexed-layout slots: train and test scores."""
    rows, fitted = _keyed_classifier(spark, base_dir, FOREST10, INDEXED)
    return split_metrics(fitted.score(rows))


def training_summary(scored_train: DataFrame) -> DataFrame:
    """(n, accuracy, fpr, tpr, f1, precision, recall) on training rows."""
    return weighted_class_metrics(confusion_counts(scored_train, LABEL, "prediction")).select(
        "n", "accuracy", "fpr", "tpr", "f1", "precision", "recall"
    )


def classifier_training_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six weighted training metrics of the logistic and forest tier classifiers."""
    rows = tier_rows(spark, base_dir)
    out = []
    for name, cfg, layout in (("logistic", LOGISTIC10, DUMMY), ("forest", FOREST10, INDEXED)):
        fitted = fit_classifier(rows, cfg, layout, seed=I.SPLIT_SEED)
        summary = training_summary(fitted.score(rows.where(F.col("is_train"))))
        out.append(summary.select(F.lit(name).alias("model"), "*"))
    return out[0].unionByName(out[1])


def model_coefficient_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficient matrix and intercepts of the logistic tier classifier, with readable names."""
    _, fitted = _keyed_classifier(spark, base_dir, LOGISTIC10, DUMMY)
    matrix = fitted.model.coefficientMatrix.toArray()
    intercepts = fitted.model.interceptVector.toArray()
    names = fitted.features.slot_names
    classes = fitted.class_names
    rows = []
    for k in range(matrix.shape[0]):
        label = classes[k] if k < len(classes) else str(k)
        rows.append((label, "intercept", float(intercepts[k])))
        rows += [(label, names[j], float(matrix[k, j])) for j in range(matrix.shape[1])]
    return spark.createDataFrame(rows, "class_label string, term string, coefficient double")


def tier_confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out confusion counts of the logistic tier classifier, by tier name."""
    rows, fitted = _keyed_classifier(spark, base_dir, LOGISTIC10, DUMMY)
    scored = fitted.score(rows.where(~F.col("is_train")))
    named = IndexToString(inputCol="prediction", outputCol="predicted_tier", labels=fitted.class_names).transform(scored)
    return named.groupBy(F.col("tier_name").alias("true_tier"), "predicted_tier").agg(F.count(F.lit(1)).alias("n"))
