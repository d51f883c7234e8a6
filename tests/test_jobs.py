"""Laws of the modelling and table jobs on the smallest table folder."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from sharecast.plans import articles, classification, experiments, features, regression, tiers
from sharecast.session import fresh_dir


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_holdout_parts_cover_the_complete_rows(spark, base):
    row = regression.linear_holdout(spark, base).collect()[0]
    rows = features.feature_table(spark, base)
    assert row.n_train + row.n_test <= rows.count()
    assert row.rmse >= 0 and (row.r2 is None or row.r2 <= 1)


def test_shared_split_matches_the_holdout_and_glm_matches_ols(spark, base):
    hold = regression.linear_holdout(spark, base).collect()[0]
    runs = {r.run_id: r for r in experiments.shared_split_model_comparison(spark, base).collect()}
    assert math.isclose(runs["R1"].rmse, hold.rmse, rel_tol=1e-6)
    assert math.isclose(runs["R2"].rmse, runs["R1"].rmse, rel_tol=1e-4)
    assert {r.n_train for r in runs.values()} == {hold.n_train}


def test_coefficient_tables(spark, base):
    ols = regression.ols_coefficients(spark, base).collect()
    glm = {r.term: r.coefficient for r in regression.glm_gaussian_coefficients(spark, base).collect()}
    assert len(ols) == 37 and ols[0].term == "intercept"
    for r in ols:
        assert glm[r.term] == pytest.approx(r.coefficient, rel=1e-4, abs=1e-3)
    lasso = regression.lasso_coefficients(spark, base).collect()
    assert lasso[0].term == "intercept" and len(lasso) >= 2


def test_classifier_laws(spark, base):
    for r in classification.classifier_training_summary(spark, base).collect():
        assert r.tpr == pytest.approx(r.accuracy) and r.recall == pytest.approx(r.accuracy)
        assert all(0 <= v <= 1 for v in (r.accuracy, r.fpr, r.f1, r.precision))
    table = classification.model_coefficient_table(spark, base).collect()
    classes = {r.class_label for r in table}
    terms = {r.term for r in table}
    assert "__unknown" in classes and "intercept" in terms
    assert len(table) == len(classes) * len(terms)


def test_confusion_counts_sum_to_test_rows(spark, base):
    counts = classification.tier_confusion_counts(spark, base).agg(F.sum("n")).first()[0]
    test = classification.logistic_tier_classifier(spark, base).where("split = 'test'").first().n
    assert counts == test


def test_saved_model_reproduces_batch_scores(spark, base):
    saved = {(r.article_id, r.crawled_at): r.prediction for r in regression.saved_model_rescoring(spark, base).collect()}
    batch = regression.batch_article_scoring(spark, base).where("NOT is_train").collect()
    assert len(saved) == len(batch)
    for r in batch:
        assert saved[(r.article_id, r.crawled_at)] == pytest.approx(r.prediction, rel=1e-9, abs=1e-6)


def test_experiment_grid_report(spark, base):
    report = experiments.model_comparison_report(spark, base).collect()
    assert len(report) == 38
    for r in report:
        if r.metric in ("rmse",):
            assert r.value >= 0
        elif r.metric == "r2":
            assert r.value is None or r.value <= 1
        else:
            assert 0 <= r.value <= 1
    by = {(r.run_id, r.metric): r.value for r in report}
    assert by[("R14", "tpr")] == pytest.approx(by[("R14", "accuracy")])
    p = by[("R13", "accuracy")]
    assert by[("R13", "f1")] == pytest.approx(2 * p * p / (1 + p))


def test_regression_runs_partition_the_rows(spark, base):
    full = experiments.full_feature_regressions(spark, base).collect()
    assert {r.run_id for r in full} == {"R1", "R2", "R3", "R4", "R5"}
    assert len({r.n_train + r.n_test for r in full}) == 1


def test_tree_fit_shape(spark, base):
    row = regression.regression_tree_fit(spark, base).collect()[0]
    assert row.depth <= 5 and row.n_leaves <= 32


def test_mean_baseline_never_beats_the_mean(spark, base):
    row = regression.mean_baseline(spark, base).collect()[0]
    assert row.r2 is None or row.r2 <= 1e-12


def test_percentile_summary_is_ordered(spark, base):
    stats = {r.stat: r.value for r in articles.shares_percentile_summary(spark, base).collect()}
    seq = [stats[k] for k in ["min", "p25", "p50", "p75", "p85", "p95", "max"]]
    assert seq == sorted(seq)


def test_seeded_split_sizes(spark, base):
    parts = {r.part: r.n for r in tiers.seeded_random_split(spark, base).collect()}
    n = parts["train"] + parts["test"]
    assert abs(parts["train"] / n - 0.7) <= 3 * math.sqrt(0.21 / n)


def test_cleaning_leaves_its_audits(spark, base):
    out = fresh_dir(spark, "cleaning")
    kept = articles.article_cleaning(spark, base, out).count()
    shapes = {r.stage: r for r in spark.read.parquet(f"{out}/shapes").collect()}
    assert shapes["clean"].n_rows == kept < shapes["raw"].n_rows
    zeros = {r.column_name: r.n_zero for r in spark.read.parquet(f"{out}/zeros").collect()}
    assert zeros["n_tokens_content"] > 0 and spark.read.parquet(f"{out}/nulls").count() == shapes["raw"].n_cols


def test_preview_is_the_first_articles(spark, base):
    rows = articles.article_preview(spark, base).collect()
    ids = sorted(r.article_id for r in articles.article_cleaning(spark, base).select("article_id").collect())
    assert [r.article_id for r in rows] == ids[:20]


def test_popularity_totals_add_up(spark, sf0001):
    rows = {(r.data_channel, r.weekday): r for r in articles.popularity_by_channel_weekday(spark, sf0001).collect()}
    pairs = [r for (channel, day), r in rows.items() if "all" not in (channel, day)]
    total = rows["all", "all"]
    assert total.n_articles == sum(r.n_articles for r in pairs)
    assert total.mean_shares == pytest.approx(sum(r.n_articles * r.mean_shares for r in pairs) / total.n_articles)
    for day in {r.weekday for r in pairs}:
        assert rows["all", day].n_articles == sum(r.n_articles for r in pairs if r.weekday == day)


def test_seeded_split_survives_repartitioning(spark, sf0001):
    rows = tiers.split_reproducibility(spark, sf0001).collect()
    assert {r.part for r in rows} == {"train", "test"}
    assert all(r.n_same == r.n_before == r.n_after > 0 for r in rows)
