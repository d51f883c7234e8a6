"""The experiment grid: every configured run (``model_runs``) split, fitted, scored and evaluated.

Work is shared across runs: the modelling rows are written once, with the part that every split
gives them; feature stages are fitted once per split and layout, and the transformed rows are kept
while the runs on them last. Only metrics (a few numbers per run) reach the driver; per-row
predictions are written by Spark, partitioned by run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.operators.evaluation import confusion_counts, weighted_class_metrics
from sharecast.operators.features import CATEGORY_COLUMNS, NUMERIC_VECTOR, fit_features, numeric_assembler, with_selection
from sharecast.operators.models import GLM, LINEAR, MAJORITY, ModelConfig, bins_for, classifier, regressor
from sharecast.operators.split import with_seeded_split
from sharecast.plans import inputs as I
from sharecast.plans.classification import LABEL, fit_label_index
from sharecast.plans.regression import fit_regression, holdout_metrics
from sharecast.plans.tiers import with_tier
from sharecast.session import fresh_dir
from sharecast.sources.tables import config_rows, read_table

REGRESSION_METRICS = ["rmse", "r2"]
BASELINE_METRICS = ["accuracy", "f1"]
TRAINING_METRICS = ["accuracy", "fpr", "tpr", "f1", "precision", "recall"]


@dataclass(frozen=True)
class Run:
    run_id: str
    task: str
    model: str
    layout: str
    use_selector: bool
    split_seed: int
    max_iter: int | None
    reg_param: float | None
    elastic_net: float | None
    num_trees: int | None

    @property
    def config(self) -> ModelConfig:
        return ModelConfig(self.model, self.task, self.max_iter, self.reg_param, self.elastic_net, self.num_trees)

    @property
    def order(self) -> int:
        digits = "".join(ch for ch in self.run_id if ch.isdigit())
        return int(digits) if digits else 0


def load_runs(spark: SparkSession, base_dir: str) -> list[Run]:
    rows = config_rows(read_table(spark, base_dir, I.RUNS))
    runs = [Run(**{f: r[f] for f in Run.__dataclass_fields__}) for r in rows]
    return sorted(runs, key=lambda r: (r.order, r.run_id))


def _part_column(seed: int) -> str:
    return f"is_train_{seed}"


class Grid:
    """Runs experiments over one set of modelling rows, sharing splits and fitted feature stages.

    A split hashes whole rows of dozens of columns, and every fit reads the rows several times. So the
    parts of all splits are found in one pass and written beside what the feature stages need.
    """

    def __init__(self, spark: SparkSession, base_dir: str, runs: Sequence[Run], keyed: bool = False):
        self.spark = spark
        self.keyed = keyed
        self.tiers = I.tiers(spark, base_dir)
        rows = I.modelling_rows(spark, base_dir, seed=I.SPLIT_SEED if keyed else None)
        rows = with_tier(rows, self.tiers, id_col=None)
        parts = ["is_train"]
        if not keyed:
            seeds = sorted({run.split_seed for run in runs})
            parts = [_part_column(seed) for seed in seeds]
            for seed, part in zip(seeds, parts):
                rows = with_seeded_split(rows, seed, cols=C.CLEAN_COLUMNS).withColumnRenamed("is_train", part)
        needed = [C.KEY, C.CRAWLED_AT, C.TARGET, "tier_name", *CATEGORY_COLUMNS, *C.FLAGS, NUMERIC_VECTOR, *parts]
        self.rows = I.materialize(numeric_assembler().transform(rows).select(*needed), "experiment_rows")
        self._fitted: dict = {}
        self._selected: dict = {}

    def split(self, seed: int) -> DataFrame:
        if self.keyed:
            return self.rows
        return self.rows.withColumn("is_train", F.col(_part_column(seed)))

    def _group(self, run: Run) -> tuple:
        return (None if self.keyed else run.split_seed, run.layout)

    def features(self, run: Run):
        """Fitted stages and transformed rows for the run's split and layout, with its selector on top."""
        key = self._group(run)
        if key not in self._fitted:
            rows = self.split(run.split_seed)
            feats = fit_features(rows.where(F.col("is_train")), run.layout)
            needed = feats.transform(rows).select(C.KEY, C.CRAWLED_AT, C.TARGET, "tier_name", "is_train", feats.features_col)
            self._fitted[key] = (feats, needed.persist(StorageLevel.MEMORY_AND_DISK))
        feats, rows = self._fitted[key]
        if not run.use_selector:
            return feats, rows
        if key not in self._selected:
            self._selected[key] = with_selection(feats, rows.where(F.col("is_train")))
        selected = self._selected[key]
        return selected, selected.model.stages[-1].transform(rows)

    def each(self, runs: list[Run]) -> Iterator[Run]:
        """The runs, those of one split and layout together; rows are released after their last run."""
        order = sorted(runs, key=lambda r: (str(self._group(r)), r.order, r.run_id))
        try:
            for i, run in enumerate(order):
                yield run
                if i + 1 == len(order) or self._group(order[i + 1]) != self._group(run):
                    self.release()
        finally:
            self.release()

    def release(self) -> None:
        for _, rows in self._fitted.values():
            rows.unpersist()
        self._fitted.clear()
        self._selected.clear()

    # Regression -----------------------------------------------------------------------------

    def regression_scored(self, run: Run) -> tuple[DataFrame, int]:
        feats, transformed = self.features(run)
        est = regressor(run.config, feats.features_col, C.TARGET, run.split_seed, bins_for(feats.category_levels()))
        model = est.fit(transformed.where(F.col("is_train")))
        return model.transform(transformed), len(feats.selected_slots)

    def regression_row(self, run: Run) -> dict:
        scored, n_selected = self.regression_scored(run)
        m = holdout_metrics(scored).first()
        return dict(run_id=run.run_id, model=run.model, layout=run.layout, n_train=m["n_train"], n_test=m["n_test"],
                    rmse=m["rmse"], r2=m["r2"], n_selected=n_selected)

    # Classification -------------------------------------------------------------------------

    def majority_row(self, run: Run) -> dict:
        rows = self.split(run.split_seed)
        train = rows.where(F.col("is_train") & F.col("tier_name").isNotNull())
        top = train.groupBy("tier_name").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "tier_name").limit(1)
        majority = top.select("tier_name").scalar()
        test = rows.where(~F.col("is_train")).select(
            F.when(F.col("tier_name") == majority, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label01"),
            F.lit(1.0).alias("prediction"),
        )
        m = weighted_class_metrics(confusion_counts(test, "label01", "prediction")).first()
        m = m.asDict() if m else {}
        return dict(run_id=run.run_id, split="test", accuracy=m.get("accuracy"), f1=m.get("f1"),
                    precision=None, recall=None, tpr=None, fpr=None)

    def classifier_row(self, run: Run) -> dict:
        feats, transformed = self.features(run)
        train = transformed.where(F.col("is_train"))
        labels = fit_label_index(train)
        est = classifier(run.config, feats.features_col, LABEL, run.split_seed, bins_for(feats.category_levels()))
        model = est.fit(labels.transform(train))
        scored = model.transform(labels.transform(train))
        m = weighted_class_metrics(confusion_counts(scored, LABEL, "prediction")).first().asDict()
        return dict(run_id=run.run_id, split="train", **{k: m[k] for k in TRAINING_METRICS})

    def classification_row(self, run: Run) -> dict:
        return self.majority_row(run) if run.model == MAJORITY else self.classifier_row(run)


REGRESSION_SCHEMA = "run_id string, model string, layout string, n_train bigint, n_test bigint, rmse double, r2 double"
CLASSIFICATION_SCHEMA = (
    "run_id string, split string, accuracy double, f1 double, precision double, recall double, tpr double, fpr double"
)


def _regression_runs(spark: SparkSession, base_dir: str, selected: bool, run_ids: set[str] | None, with_selected: bool) -> DataFrame:
    runs = [r for r in load_runs(spark, base_dir) if r.task == "regression"]
    runs = [r for r in runs if (run_ids is not None and r.run_id in run_ids) or (run_ids is None and r.use_selector == selected)]
    grid = Grid(spark, base_dir, runs)
    rows = [grid.regression_row(r) for r in grid.each(runs)]
    schema = REGRESSION_SCHEMA + (", n_selected int" if with_selected else "")
    cols = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def _is_plain(run: Run) -> bool:
    return not (run.reg_param or 0.0) > 0.0


def full_feature_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The configured regressions without feature selection: held-out error per run."""
    ids = {r.run_id for r in load_runs(spark, base_dir) if r.task == "regression" and not r.use_selector}
    return _regression_runs(spark, base_dir, False, ids, with_selected=False)


def selected_feature_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unpenalized regressions after the F-test filter: held-out error and slots kept per run."""
    ids = {r.run_id for r in load_runs(spark, base_dir) if r.task == "regression" and r.use_selector and _is_plain(r)}
    return _regression_runs(spark, base_dir, True, ids, with_selected=True)


def regularized_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge and lasso least squares on F-test-selected slots: held-out error per run."""
    ids = {r.run_id for r in load_runs(spark, base_dir) if r.task == "regression" and not _is_plain(r)}
    return _regression_runs(spark, base_dir, True, ids, with_selected=True)


def tier_classification_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority baseline (test), logistic regression and forest (training) tier classification runs."""
    runs = [r for r in load_runs(spark, base_dir) if r.task == "classification"]
    grid = Grid(spark, base_dir, runs)
    rows = [grid.classification_row(r) for r in grid.each(runs)]
    cols = [f.split()[0] for f in CLASSIFICATION_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], CLASSIFICATION_SCHEMA)


def model_comparison_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every configured run end to end, as one long (run_id, split, metric, value) report; written and returned."""
    runs = load_runs(spark, base_dir)
    grid = Grid(spark, base_dir, runs)
    out = []
    for run in grid.each(runs):
        if run.task == "regression":
            row = grid.regression_row(run)
            out += [(run.run_id, "test", m, row[m]) for m in REGRESSION_METRICS]
        else:
            row = grid.classification_row(run)
            names = BASELINE_METRICS if run.model == MAJORITY else TRAINING_METRICS
            out += [(run.run_id, row["split"], m, row[m]) for m in names]
    report = spark.createDataFrame(out, "run_id string, split string, metric string, value double")
    path = fresh_dir(spark, "tables", "model_comparison")
    report.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def shared_split_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The configured regressions compared fairly on one keyed train/test split."""
    runs = [r for r in load_runs(spark, base_dir) if r.task == "regression"]
    grid = Grid(spark, base_dir, runs, keyed=True)
    rows = [grid.regression_row(r) for r in grid.each(runs)]
    return spark.createDataFrame(
        [(r["run_id"], r["n_train"], r["n_test"], r["rmse"], r["r2"]) for r in rows],
        "run_id string, n_train bigint, n_test bigint, rmse double, r2 double",
    )


def test_set_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of every configured regression on the keyed split, written partitioned by run."""
    runs = [r for r in load_runs(spark, base_dir) if r.task == "regression"]
    grid = Grid(spark, base_dir, runs, keyed=True)
    path = fresh_dir(spark, "tables", "test_set_predictions")
    for run in grid.each(runs):
        scored, _ = grid.regression_scored(run)
        (
            scored.where(~F.col("is_train"))
            .select(F.lit(run.run_id).alias("run_id"), C.KEY, C.CRAWLED_AT, C.TARGET, "prediction")
            .write.mode("append")
            .partitionBy("run_id")
            .parquet(path)
        )
    return spark.read.parquet(path).select("run_id", C.KEY, C.CRAWLED_AT, C.TARGET, "prediction")


def selected_linear_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficients of the configured unpenalized linear models after feature selection."""
    runs = [r for r in load_runs(spark, base_dir) if r.task == "regression" and r.use_selector and _is_plain(r) and r.model in (LINEAR, GLM)]
    terms = []
    for run in runs:
        rows = I.modelling_rows(spark, base_dir, seed=run.split_seed)
        fitted = fit_regression(rows, run.config, run.layout, select=True, seed=run.split_seed)
        terms += [(run.run_id, *t) for t in fitted.coefficients()]
    return spark.createDataFrame(terms, "run_id string, term string, coefficient double")
