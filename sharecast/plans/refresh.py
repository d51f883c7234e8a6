"""Refreshing the served popularity model as new articles arrive.

Served models live in a folder of numbered versions, of which the newest serves. A refresh fits one
candidate on every training row that has arrived, compares it with the served model on the held-out
rows, and publishes it when its error is lower. The next run loads what this one published.

Crawl records and feed rows are split by the same rule on their page address, so a page that is in
both never trains a model that it then tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.expressions import trimmed
from sharecast.operators.cleaning import cast_to_int, complete_rows
from sharecast.operators.evaluation import regression_metrics
from sharecast.operators.features import DUMMY
from sharecast.operators.models import LINEAR, ModelConfig
from sharecast.operators.split import with_keyed_split
from sharecast.plans import inputs as I
from sharecast.plans.experiments import load_runs
from sharecast.plans.regression import OLS, fit_regression
from sharecast.session import fresh_dir
from sharecast.streaming.sinks import read_batches, write_batch

VERSIONS_SCHEMA = "version int, model string"
REPORT_SCHEMA = (
    "data string, n_train bigint, n_holdout bigint, served_rmse double, candidate_rmse double, "
    "replaced boolean, served_version int"
)


class ServedModels:
    """The versions of one served model under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _newest(self) -> tuple[int, str | None]:
        versions = read_batches(self.spark, os.path.join(self.path, "versions"), VERSIONS_SCHEMA)
        newest = versions.agg(F.max(F.struct("version", "model")).alias("newest")).first()["newest"]
        return (newest["version"], newest["model"]) if newest else (0, None)

    def version(self) -> int:
        """The served version; 0 when none was published."""
        return self._newest()[0]

    def load(self) -> PipelineModel | None:
        model = self._newest()[1]
        return PipelineModel.load(os.path.join(self.path, model)) if model else None

    def publish(self, model: PipelineModel) -> int:
        """Save a model as the next version. It serves once its version is listed, so never half written."""
        version, name = self.version() + 1, f"model-{uuid.uuid4().hex}"
        model.write().save(os.path.join(self.path, name))
        listed = self.spark.createDataFrame([(version, name)], VERSIONS_SCHEMA)
        write_batch(listed, os.path.join(self.path, "versions"), version)
        return version


def refresh_model(models: ServedModels, rows: DataFrame, cfg: ModelConfig) -> dict:
    """Fit one candidate on the training part of ``rows``; publish it if it beats the served model on the rest."""
    holdout = rows.where(~F.col("is_train"))

    def error(model: PipelineModel) -> float | None:
        return regression_metrics(model.transform(holdout)).first()["rmse"]

    served, candidate = models.load(), fit_regression(rows, cfg, DUMMY).pipeline()
    served_rmse, candidate_rmse = error(served) if served else None, error(candidate)
    replaced = served is None or (candidate_rmse is not None and candidate_rmse < served_rmse)
    return {
        "served_rmse": served_rmse,
        "candidate_rmse": candidate_rmse,
        "replaced": replaced,
        "served_version": models.publish(candidate) if replaced else models.version(),
    }


def split_by_page(rows: DataFrame) -> DataFrame:
    """Add ``is_train`` from the trimmed page address; rows without an address share a part."""
    page = F.coalesce(trimmed(C.URL), F.lit(""))
    return with_keyed_split(rows.withColumn("page", page), "page", I.SPLIT_SEED).drop("page", "bucket")


def feed_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded feed rows cleaned like the records: int truncation, non-empty bodies, complete rows."""
    return complete_rows(cast_to_int(I.loaded_feed(spark, base_dir)).where(F.col("n_tokens_content") > 10), C.FEATURES + [C.TARGET])


def _served_config(spark: SparkSession, base_dir: str) -> ModelConfig:
    """The first unpenalized least-squares run of the experiment grid."""
    for run in load_runs(spark, base_dir):
        if run.task == "regression" and run.model == LINEAR and not run.use_selector and not (run.reg_param or 0):
            return run.config
    return OLS


def incremental_model_refresh(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Refresh the model served from ``model_dir`` with the crawl records and the feed articles that have arrived.

    Where nothing is served yet (or no folder is given), a first model is published from the records alone.
    Returns one row per refresh: the data, held-out errors of the served model and of the candidate,
    whether the candidate replaced it, and the version that serves now.
    """
    models = ServedModels(spark, model_dir or fresh_dir(spark, "models", "served"))
    cfg = _served_config(spark, base_dir)
    cols = [*C.FEATURES, C.TARGET, "is_train"]
    records = split_by_page(I.modelling_rows(spark, base_dir, seed=None)).select(*cols)
    arrived = I.materialize(split_by_page(feed_articles(spark, base_dir)).select(*cols), "feed_articles")
    inputs = {"records and feed": records.unionByName(arrived)}
    if not models.version():
        inputs = {"records": records} | inputs
    report = []
    for data, rows in inputs.items():
        sizes = rows.agg(F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_holdout")).first()
        report.append({"data": data, **sizes.asDict(), **refresh_model(models, rows, cfg)})
    return spark.createDataFrame(report, REPORT_SCHEMA)
