"""Which model serves after a refresh, on articles made up so that the better model is known."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.plans.refresh import ServedModels, incremental_model_refresh, refresh_model, split_by_page
from sharecast.plans.regression import OLS
from sharecast.session import fresh_dir


def articles(spark, learnt: float):
    """Held-out pages have 3 shares per link; training pages have ``learnt``."""
    noise = [F.pmod(F.xxhash64("id", F.lit(c)), F.lit(100)).cast("double").alias(c) for c in C.FEATURES]
    rows = spark.range(400).select((F.col("id") % 4 != 0).alias("is_train"), *noise)
    return rows.withColumn(C.TARGET, F.col("num_hrefs") * F.when(F.col("is_train"), learnt).otherwise(3.0))


def test_only_a_better_model_replaces_the_served_one(spark):
    path = fresh_dir(spark, "served")
    # Each refresh starts from the folder alone, as a new run would.
    first, better, worse = (refresh_model(ServedModels(spark, path), articles(spark, x), OLS) for x in (1.0, 3.0, 2.0))
    assert [r["replaced"] for r in (first, better, worse)] == [True, True, False]
    assert [r["served_version"] for r in (first, better, worse)] == [1, 2, 2]
    assert better["served_rmse"] == pytest.approx(first["candidate_rmse"])
    assert worse["served_rmse"] == pytest.approx(0, abs=1e-6) and worse["candidate_rmse"] > 1


def test_a_page_is_on_one_side_whatever_its_source(spark):
    pages = [(f"http://a/{i}", f" http://a/{i} ") for i in range(50)]
    parts = [split_by_page(spark.createDataFrame([(p[k],) for p in pages], "url string")).collect() for k in (0, 1)]
    assert [r.is_train for r in parts[0]] == [r.is_train for r in parts[1]]
    assert len({r.is_train for r in parts[0]}) == 2


def test_the_next_run_starts_from_the_served_model(spark, sf001):
    path = fresh_dir(spark, "served")
    first = incremental_model_refresh(spark, sf001, path).collect()
    again = incremental_model_refresh(spark, sf001, path).collect()
    assert [r.data for r in first] == ["records", "records and feed"] and [r.data for r in again] == ["records and feed"]
    assert first[1].n_train > first[0].n_train and first[0].served_version == 1
    assert again[0].served_rmse == pytest.approx(min(first[1].served_rmse, first[1].candidate_rmse))
