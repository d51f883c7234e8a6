"""Robust fits, model differences, drift, feature importance and classifiers on data with a known answer."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.operators.drift import compare_columns, value_counts
from sharecast.operators.features import DUMMY, INDEXED, EmptySelectionError, fit_features, ftest_table, layout_arrays
from sharecast.plans import classification, regression
from sharecast.plans import inputs as I
from sharecast.plans.comparison import difference_intervals
from sharecast.plans.robust import huber_fit, robust_regression
from tests.planted import planted_articles, write_articles


@pytest.fixture(scope="module")
def base(spark, sf0001, tmp_path_factory):
    return write_articles(spark, planted_articles(), tmp_path_factory.mktemp("planted"), sf0001)


def test_robust_fit_ignores_how_extreme_an_outlier_is(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 2))
    y = 5 + 3 * x[:, 0] - 2 * x[:, 1] + rng.normal(0, 0.5, 600)
    fits = []
    for extreme in (1e3, 1e5):
        spoiled = np.where(np.arange(600) % 20 == 0, y + extreme, y)
        fits.append(huber_fit(spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "y": spoiled})), ["a", "b"], "y"))
    assert fits[0].coefficients == pytest.approx([3, -2], abs=0.15) and fits[0].intercept == pytest.approx(5, abs=0.15)
    assert fits[1].coefficients == pytest.approx(fits[0].coefficients, abs=1e-3)


def test_robust_model_beats_least_squares_on_spoiled_records(spark, tmp_path):
    rows = planted_articles()
    spoiled = rows[C.KEY] % 25 == 0
    rows.loc[spoiled, C.TARGET] *= 300
    folder = write_articles(spark, rows, tmp_path / "spoiled")
    got = {r.model: r for r in robust_regression(spark, folder, str(tmp_path / "terms")).collect()}
    assert got["robust"].median_error < 150 < got["least_squares"].median_error
    assert got["robust"].median_error < got["median"].median_error
    assert len({(r.n_train, r.n_test) for r in got.values()}) == 1
    terms = {r.term: r.coefficient for r in spark.read.parquet(str(tmp_path / "terms")).collect()}
    assert len(terms) == 36 and terms["num_imgs"] == pytest.approx(60, rel=0.1)


def test_difference_intervals_cover_known_differences(spark):
    rng = np.random.default_rng(4)
    errors = {"A": rng.normal(0, 1, 3000), "B": rng.normal(0, 1, 3000), "C": rng.normal(0, 1.5, 3000)}
    errors["D"] = errors["A"]
    # Every article has three rows, one of them wildly wrong in A and D.
    rows = [(run, i // 3, 100.0, 100.0 + float(e)) for run, values in errors.items() for i, e in enumerate(values)]
    predictions = spark.createDataFrame(rows, "run_id string, article_id long, shares double, prediction double")
    got = {(r.run_a, r.run_b): r for r in difference_intervals(predictions, list(errors)).collect()}
    assert len(got) == 6
    same, differ = got["A", "B"], got["A", "C"]
    assert same.low < 0 < same.high and differ.low < -0.5 < differ.high < 0
    assert tuple(got["A", "D"])[2:] == (0.0, 0.0, 0.0)
    # The interval's width against the formula for the deviation of a root mean square.
    assert (same.high - same.low) == pytest.approx(2 * 1.96 * np.sqrt(2 / (2 * 3000)), rel=0.15)
    empty = difference_intervals(predictions.limit(0), ["A", "B"]).collect()
    assert [tuple(r) for r in empty] == [("A", "B", None, None, None)]


def test_drift_equals_the_distance_of_all_values(spark):
    rng = np.random.default_rng(6)
    left = pd.DataFrame({"a": rng.normal(size=900), "b": rng.integers(0, 4, 900).astype(float), "c": np.nan, "d": 1.0})
    right = pd.DataFrame({"a": rng.normal(0.3, 1, 500), "b": rng.integers(1, 5, 500).astype(float), "c": 2.0, "d": 1.0})
    left.loc[::9, "b"] = np.nan
    frames = [spark.createDataFrame(t) for t in (left, right)]
    counts = value_counts(*frames, list(left)).cache()
    got = {r.column_name: r for r in compare_columns(counts, list(left)).collect()}
    for c in ("a", "b"):
        x, y = np.sort(left[c].dropna()), np.sort(right[c])
        every = np.concatenate([x, y])
        apart = np.abs(np.searchsorted(x, every, "right") / len(x) - np.searchsorted(y, every, "right") / len(y)).max()
        assert got[c].distance == pytest.approx(apart) and got[c].mean_left == pytest.approx(x.mean()) and got[c].n_left == len(x)
    assert (got["c"].n_left, got["c"].n_right, got["c"].mean_left, got["c"].mean_right, got["c"].distance) == (0, 500, None, 2.0, None)
    assert got["d"].distance == 0
    assert [r.n_left for r in compare_columns(counts.limit(0), ["a"]).collect()] == [0]


def test_trees_rely_on_the_planted_features(spark, base):
    rows = regression.feature_importance_report(spark, base).collect()
    for model in ("tree", "forest", "boosted"):
        own = sorted((r for r in rows if r.model == model), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 26)) and sum(r.importance for r in own) == pytest.approx(1)
        assert own[0].feature_name == "num_imgs" and "weekday" in {r.feature_name for r in own[:4]}


def test_classifiers_beat_the_majority_on_planted_articles(spark, base):
    majority = max(r.n for r in I.modelling_rows(spark, base).where("not is_train").withColumn(
        "tier", F.expr("shares >= 4300")).groupBy("tier").agg(F.count("*").alias("n")).collect())
    for job in (classification.logistic_tier_classifier, classification.forest_tier_classifier):
        test = job(spark, base).where("split = 'test'").first()
        assert test.accuracy > 1.05 * majority / test.n


def test_selected_slots_are_those_of_the_ftest_table(spark, base):
    train = I.modelling_rows(spark, base).where("is_train")
    selected = fit_features(train, DUMMY, select=True).slot_names
    table = ftest_table(train, C.DUMMY_LAYOUT).where("selected").orderBy("slot").collect()
    assert selected == [r.feature_name for r in table] and {"num_imgs", "global_subjectivity", "weekday_is_monday"} <= set(selected)
    with pytest.raises(EmptySelectionError):
        fit_features(train.withColumn(C.TARGET, F.lit(7.0)), DUMMY, select=True)


def test_indexed_slots_number_the_categories_by_frequency(spark):
    rows = [("tech", "monday"), ("tech", "friday"), ("world", "friday"), (None, "friday")]
    table = [(*r, *(float(i) for _ in C.NUMERIC_FEATURES)) for i, r in enumerate(rows)]
    frame = spark.createDataFrame(table, "data_channel string, weekday string, " + ", ".join(f"{c} double" for c in C.NUMERIC_FEATURES))
    vectors = [r.indexed_features for r in layout_arrays(fit_features(frame, INDEXED).transform(frame)).collect()]
    assert [v[23:] for v in vectors] == [[0.0, 1.0], [0.0, 0.0], [1.0, 0.0], [2.0, 0.0]]
    assert [v[0] for v in vectors] == pytest.approx([(i - 1.5) / np.std(range(4), ddof=1) for i in range(4)])
