"""Edge cases of the operators on small tables built here, odd rows included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.categories import FlagGroup, Tier, decode_one_hot, tier_name
from sharecast.functions.distributions import f_upper_tail
from sharecast.functions.expressions import trimmed, truncate_to_int, utc_weekday_index
from sharecast.operators import audits
from sharecast.operators.cleaning import guarded_filter
from sharecast.operators.evaluation import confusion_counts, regression_metrics, weighted_class_metrics
from sharecast.operators.features import DUMMY, category_index_table, fit_features, ftest_table, layout_arrays, standardization_stats
from sharecast.operators.split import with_keyed_split, with_seeded_split

TIERS = [
    Tier(1, "very poor", None, 945.0),
    Tier(2, "poor", 945.0, 1400.0),
    Tier(3, "average", 1400.0, 2700.0),
    Tier(4, "good", 2700.0, 4300.0),
    Tier(5, "very good", 4300.0, 10700.0),
    Tier(6, "exceptionally good", 10700.0, None),
]


def test_truncation_toward_zero_and_bad_values_to_null(spark):
    df = spark.createDataFrame([(2.7,), (-0.7,), (-1.0,), (3e10,), (None,), (float("nan"),), (float("inf"),)], "x double")
    got = [r[0] for r in df.select(truncate_to_int("x")).collect()]
    assert got == [2, 0, -1, None, None, None, None]


@pytest.mark.parametrize(
    "values, expected",
    [([0, 9, 10, 11, None], [11]), ([9, 10, 11, None], [9, 10, 11, None])],
)
def test_guarded_filter_fires_only_with_an_empty_body(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "n int")
    got = [r[0] for r in guarded_filter(df, "n").collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == sorted(expected, key=lambda v: (v is None, v))


def test_decode_first_set_flag_wins_and_no_flag_is_null(spark):
    group = FlagGroup("g", ("a", "b"), ("a", "b"))
    df = spark.createDataFrame([(1, 0), (0, 1), (1, 1), (0, 0), (None, 1)], "a int, b int")
    assert [r[0] for r in df.select(decode_one_hot(group)).collect()] == ["a", "b", "a", None, "b"]


def test_tiers_are_left_closed_and_nan_is_top(spark):
    df = spark.createDataFrame([(944.0,), (945.0,), (1400.0,), (2700.0,), (4300.0,), (10700.0,), (None,), (float("nan"),)], "y double")
    got = [r[0] for r in df.select(tier_name(F.col("y"), TIERS)).collect()]
    assert got == ["very poor", "poor", "average", "good", "very good", "exceptionally good", None, "exceptionally good"]


def test_trim_keeps_case_and_inner_spaces(spark):
    df = spark.createDataFrame([("  Http://A b/ \t",), (None,)], "u string")
    assert [r[0] for r in df.select(trimmed("u")).collect()] == ["Http://A b/", None]


def test_utc_weekday(spark):
    df = spark.sql("SELECT TIMESTAMP '2025-01-06 00:00:00' AS t UNION ALL SELECT TIMESTAMP '2026-12-31 23:59:59'")
    assert [r[0] for r in df.select(utc_weekday_index("t")).collect()] == [0, 3]


def test_null_audit_counts_nan_as_a_value(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    row = audits.null_audit(df).collect()[0]
    assert (row.column_name, row.dtype, row.n_null) == ("x", "double", 1)


def test_exact_percentiles_take_position_ceil_p_n(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 4, 2, 3]] + [(None,)], "y double")
    got = {r.p: r.value for r in audits.exact_percentiles(df, "y", [0.25, 0.5, 0.85, 1.0]).collect()}
    assert got == {0.25: 2.0, 0.5: 3.0, 0.85: 5.0, 1.0: 5.0}


def test_exact_percentiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "y double")
    assert [r.value for r in audits.exact_percentiles(df, "y", [0.5]).collect()] == [None]


def test_standardization_uses_sample_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    got = {r.column_name: (r.mean, r.stddev) for r in standardization_stats(df, ["x", "k"]).collect()}
    assert got == {"x": (2.0, 1.0), "k": (5.0, 0.0)}


def test_category_index_by_count_then_value_with_null_last(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "c string")
    got = {(r.value, r.n, r.idx) for r in category_index_table(df, ["c"]).collect()}
    assert got == {("c", 2, 0.0), ("a", 1, 1.0), ("b", 1, 2.0), (None, 1, 3.0)}


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "shares double, prediction double")
    row = regression_metrics(df).collect()[0]
    assert math.isclose(row.rmse, math.sqrt(4 / 3)) and math.isclose(row.r2, -1.0)


def test_regression_r2_is_null_for_constant_labels(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "shares double, prediction double")
    assert regression_metrics(df).collect()[0].r2 is None


def test_weighted_metrics_agree_with_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rows = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 0.0), (2.0, 2.0), (2.0, 2.0), (0.0, 0.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = weighted_class_metrics(confusion_counts(df, "label", "prediction")).collect()[0]
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    for ours_name, theirs in [
        ("accuracy", "accuracy"), ("f1", "f1"), ("precision", "weightedPrecision"),
        ("recall", "weightedRecall"), ("fpr", "weightedFalsePositiveRate"),
    ]:
        assert math.isclose(ours[ours_name], ev.setMetricName(theirs).evaluate(df), rel_tol=1e-9), ours_name


def test_majority_relabelling_gives_closed_form_scores(spark):
    # 1 of 4 test rows carries the training majority: p = 0.25.
    df = spark.createDataFrame([(1.0,), (0.0,), (0.0,), (0.0,)], "y double").withColumn("prediction", F.lit(1.0))
    row = weighted_class_metrics(confusion_counts(df, "y", "prediction")).collect()[0]
    assert math.isclose(row.accuracy, 0.25) and math.isclose(row.f1, 2 * 0.25**2 / 1.25)


def test_keyed_split_ignores_partitioning_and_keeps_keys_together(spark):
    df = spark.range(0, 2000).select((F.col("id") % 700).alias("k"), F.col("id").alias("v"))
    a = {(r.k, r.v, r.is_train) for r in with_keyed_split(df, "k", 1).collect()}
    b = {(r.k, r.v, r.is_train) for r in with_keyed_split(df.repartition(7), "k", 1).collect()}
    assert a == b
    parts = {}
    for k, _, t in a:
        parts.setdefault(k, set()).add(t)
    assert all(len(s) == 1 for s in parts.values())


def test_seeded_split_is_complete_disjoint_and_near_70_percent(spark):
    df = spark.range(0, 20000).select(F.col("id"), (F.col("id") * 7 % 13).alias("x"))
    split = with_seeded_split(df, seed=5, cols=["id", "x"])
    counts = {r.is_train: r["count"] for r in split.groupBy("is_train").count().collect()}
    assert sum(counts.values()) == 20000
    assert abs(counts[True] / 20000 - 0.7) < 0.02
    again = {r.id for r in with_seeded_split(df.repartition(5), seed=5, cols=["id", "x"]).where("is_train").collect()}
    assert again == {r.id for r in split.where("is_train").collect()}


def test_f_distribution_tail():
    assert math.isclose(f_upper_tail(4.9646, 1, 10), 0.05, rel_tol=1e-4)
    assert math.isclose(f_upper_tail(3.8508, 1, 1000), 0.05, rel_tol=1e-4)
    assert f_upper_tail(math.inf, 1, 10) == 0.0


def test_ftest_keeps_signal_and_drops_constant_and_noise(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for _ in range(3000):
        a, z = rnd.gauss(0, 1), rnd.gauss(0, 1)
        rows.append((a, z, 1.0, 3 * a + rnd.gauss(0, 1)))
    df = spark.createDataFrame(rows, "a double, z double, k double, y double")
    got = {r.feature_name: r for r in ftest_table(df, ["a", "z", "k"], "y").collect()}
    assert got["a"].selected and got["a"].p_value < 1e-10
    assert not got["k"].selected and got["k"].f_stat is None
    assert got["z"].p_value > 0.05


def test_csv_scan_round_trip_with_padded_names(spark, tmp_path):
    from sharecast.sources.csv import csv_scan

    path = tmp_path / "f.csv"
    path.write_text("u, a, y\nx, 12.0, 593\nz, 1.5, 7\n")
    raw = csv_scan(spark, str(path))
    assert raw.columns == ["u", " a", " y"]
    assert dict(raw.dtypes)[" a"] == "double" and dict(raw.dtypes)[" y"] == "double"
    trimmed_df = csv_scan(spark, str(path), trim_names=True)
    assert trimmed_df.columns == ["u", "a", "y"]
    assert sorted(tuple(r) for r in trimmed_df.collect()) == [("x", 12.0, 593.0), ("z", 1.5, 7.0)]
    bad = tmp_path / "g.csv"
    bad.write_text("a, a\n1, 2\n")
    with pytest.raises(ValueError):
        csv_scan(spark, str(bad), trim_names=True)


def test_exact_percentiles_by_group_over_many_values(spark):
    rows = [(g, float(i * i % 4001)) for g in ("a", None) for i in range(1500)] + [("b", 7.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, y double")
    got = {(r.g, r.p): r.value for r in audits.exact_percentiles(df, "y", [0.25, 0.5, 0.99], ["g"]).collect()}
    expected = {("b", p): 7.0 for p in (0.25, 0.5, 0.99)}
    values = sorted(v for g, v in rows if g == "a")
    for g in ("a", None):
        expected |= {(g, p): values[math.ceil(p * len(values)) - 1] for p in (0.25, 0.5, 0.99)}
    assert got == expected


@pytest.mark.parametrize("drop_last", [False, True])
def test_dummy_layout_holds_scaled_numbers_then_flags(spark, drop_last):
    numbers = [{c: float(i) for c in C.NUMERIC_FEATURES} for i in (1, 2, 3)]
    flags = [{f: float(f in on) for f in C.FLAGS} for on in ([C.CHANNEL_FLAGS[-1]], [C.WEEKDAY_FLAGS[0]], [C.WEEKDAY_FLAGS[-1]])]
    df = spark.createDataFrame([n | f for n, f in zip(numbers, flags)])
    fitted = fit_features(df, DUMMY, drop_last=drop_last)
    kept = [f for f in C.FLAGS if not drop_last or f not in (C.CHANNEL_FLAGS[-1], C.WEEKDAY_FLAGS[-1])]
    assert fitted.slot_names[len(numbers[0]):] == kept
    vectors = layout_arrays(fitted.transform(df).orderBy(C.NUMERIC_FEATURES[0])).select("dummy_features").collect()
    for i, (row,) in enumerate(vectors):
        assert row == pytest.approx([i - 1.0] * len(numbers[0]) + [flags[i][f] for f in kept])
