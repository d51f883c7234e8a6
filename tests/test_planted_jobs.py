"""Model and report jobs on articles whose shares follow a known rule."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.categories import load_tiers
from sharecast.operators.linear import penalized
from sharecast.operators.moments import moments_by
from sharecast.operators.split import with_seeded_split
from sharecast.plans import articles, classification, experiments, features, regression, tiers
from sharecast.plans import inputs as I
from sharecast.session import remove_intermediates
from tests.planted import planted_articles, write_articles


@pytest.fixture(scope="module")
def base(spark, sf0001, tmp_path_factory):
    return write_articles(spark, planted_articles(), tmp_path_factory.mktemp("planted"), sf0001)


@pytest.fixture(scope="module")
def train(spark, base) -> pd.DataFrame:
    return I.modelling_rows(spark, base).where("is_train").toPandas()


def test_percentiles_by_channel(spark, base):
    rows = I.cleaned(spark, base).toPandas()
    channel = rows[C.CHANNEL_FLAGS].idxmax(axis=1).where(rows[C.CHANNEL_FLAGS].any(axis=1))
    middle = lambda own: (len(own), np.sort(own)[(len(own) + 1) // 2 - 1])
    got = articles.shares_percentiles_by_channel(spark, base).collect()
    assert sorted((r.n, r.p50) for r in got) == sorted(middle(own) for _, own in rows.shares.groupby(channel.fillna("none")))


def test_weekday_totals_are_medians_of_single_articles(spark, base):
    rows = I.cleaned(spark, base).toPandas().sort_values([C.CRAWLED_AT, C.TARGET]).groupby(C.KEY).tail(1)
    total = articles.popularity_by_channel_weekday(spark, base).where("data_channel = 'all' and weekday = 'all'").first()
    assert total.n_articles == len(rows) and total.mean_shares == pytest.approx(rows.shares.mean())
    assert total.median_shares == np.sort(rows.shares)[(len(rows) + 1) // 2 - 1]


def test_quality_report_counts_the_raw_table(spark, base):
    rows = planted_articles()
    got = {(r.column_name, r.metric): r.value for r in articles.article_quality_report(spark, base).where("stage = 'raw'").collect()}
    assert (got["*", "rows"], got["shares", "nulls"], got["n_tokens_content", "below_10"]) == (len(rows), 0, 0)
    assert got["shares", "mean"] == pytest.approx(rows.shares.mean()) and got["shares", "max"] == rows.shares.max()


def test_tier_labels_are_numbered_by_frequency(spark, base, train):
    named = tiers.with_tier(I.modelling_rows(spark, base).where("is_train"), I.tiers(spark, base), id_col=None).groupBy("tier_name").count().toPandas()
    expected = named.sort_values(["count", "tier_name"], ascending=[False, True]).tier_name.tolist()
    got = tiers.tier_label_indexing(spark, base).toPandas()
    name, index = got.columns[0], got.columns[-1]
    seen = got[got[name].isin(expected)].sort_values(index)
    assert seen[name].tolist() == expected and seen[index].tolist() == list(range(len(expected)))


def test_f_statistics_equal_the_correlations(spark, base, train):
    got = {r.feature_name: r for r in features.ftest_feature_selection(spark, base).collect()}
    for slot in ("num_imgs", "weekday_is_monday", "kw_avg_avg"):
        r2 = np.corrcoef(train[slot].astype(float), train.shares)[0, 1] ** 2
        assert got[slot].f_stat == pytest.approx(r2 * (len(train) - 2) / (1 - r2))
    assert got["num_imgs"].selected and got["num_imgs"].p_value < 1e-20


def test_penalized_coefficients_equal_the_direct_solution(spark, base):
    rows = I.modelling_rows(spark, base).where("is_train")
    columns = [*C.DUMMY_LAYOUT, C.TARGET]
    moments = moments_by(rows.select(columns), columns, F.lit(0))[0]
    for job, share in ((regression.ridge_coefficients, 0.0), (regression.lasso_coefficients, 1.0)):
        got = {r.term: r.coefficient for r in job(spark, base).collect()}
        slots = [t for t in got if t != "intercept"]
        spread = {s: np.sqrt(moments.products[i, i] / (moments.n - 1)) if s in C.NUMERIC_FEATURES else 1.0 for i, s in enumerate(columns)}
        expected = penalized(moments, slots, C.TARGET, 0.5, share).coefficients * [spread[s] for s in slots]
        assert [got[s] for s in slots] == pytest.approx(expected, rel=1e-3, abs=0.05)


def test_tree_ensembles_beat_the_mean(spark, base):
    mean = regression.mean_baseline(spark, base).first().rmse
    for job in (regression.regression_forest_fit, regression.boosted_trees_fit):
        assert job(spark, base).first().rmse < 0.7 * mean


def test_least_squares_as_a_tier_classifier(spark, base):
    scored = regression.batch_article_scoring(spark, base).where("not is_train").toPandas()
    cuts = [t.lower for t in load_tiers(spark.read.parquet(f"{base}/popularity_tiers.parquet")) if t.lower is not None]
    same = np.searchsorted(cuts, scored.shares, "right") == np.searchsorted(cuts, scored.prediction, "right")
    got = regression.tier_classification_metrics(spark, base).first()
    assert (got.n, got.accuracy) == (len(scored), pytest.approx(same.mean()))


def test_configured_runs_find_the_rule(spark, base):
    for job, runs in ((experiments.selected_feature_regressions, 5), (experiments.regularized_regressions, 2)):
        rows = job(spark, base).collect()
        assert len(rows) == runs and all(r.n_selected >= 2 for r in rows)
        assert all(r.rmse < 130 for r in rows if r.layout == "dummy")
    weights = [r for r in experiments.selected_linear_coefficients(spark, base).collect() if r.term == "weekday_is_monday"]
    assert len(weights) == 2 and all(r.coefficient == pytest.approx(400, abs=60) for r in weights)


def test_splits_are_found_once_for_all_runs(spark, base):
    runs = experiments.load_runs(spark, base)
    grid = experiments.Grid(spark, base, runs)
    key = [C.KEY, C.CRAWLED_AT]
    for seed in {run.split_seed for run in runs}:
        rows = grid.split(seed)
        assert "xxhash64" not in rows._jdf.queryExecution().optimizedPlan().toString()
        expected = with_seeded_split(I.modelling_rows(spark, base, seed=None), seed, cols=C.CLEAN_COLUMNS)
        assert rows.select(*key, "is_train").exceptAll(expected.select(*key, "is_train")).isEmpty() and rows.count() == expected.count()


def test_runs_of_one_split_and_layout_share_their_selection(spark, base):
    runs = {run.run_id: run for run in experiments.load_runs(spark, base)}
    grid = experiments.Grid(spark, base, list(runs.values()))
    linear, ridge, lasso, other = (grid.features(runs[r])[0] for r in ("R6", "R11", "R12", "R7"))
    grid.release()
    assert linear is ridge is lasso and other is not linear


def test_classifier_runs_beat_the_majority(spark, base):
    runs = {r.run_id: r for r in experiments.tier_classification_runs(spark, base).collect()}
    assert set(runs) == {"R13", "R14", "R15"}
    assert runs["R14"].accuracy > runs["R13"].accuracy and runs["R15"].accuracy > runs["R13"].accuracy
    assert classification.classifier_training_summary(spark, base).count() == 2


def test_every_run_predicts_the_same_test_rows(spark, base):
    predictions = experiments.test_set_predictions(spark, base)
    sizes = {r["run_id"]: r["count"] for r in predictions.groupBy("run_id").count().collect()}
    assert len(sizes) == 12 and set(sizes.values()) == {I.modelling_rows(spark, base).where("not is_train").count()}


def test_jobs_share_one_copy_until_the_records_change(spark, sf0001, tmp_path):
    folder = write_articles(spark, planted_articles(60), tmp_path / "few", sf0001)
    copy = lambda: I.modelling_rows(spark, folder).inputFiles()
    first = copy()
    assert copy() == first
    spark.createDataFrame(planted_articles(30, seed=9)).write.mode("append").parquet(f"{folder}/article_records.parquet")
    assert copy() != first and I.modelling_rows(spark, folder).count() == 90
    remove_intermediates(spark)
    assert not any(spark._jvm.java.io.File(f.replace("file://", "")).exists() for f in first)
    assert I.modelling_rows(spark, folder).count() == 90
