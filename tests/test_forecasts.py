"""Intervals, lift, growth forecasts and correlations against NumPy and pandas."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest

from sharecast import columns as C
from sharecast.functions.distributions import t_quantile
from sharecast.plans import forecasts, linear
from sharecast.streaming.monitor import monthly_sums
from tests.planted import planted_articles, write_articles


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    rows = planted_articles()
    rows.loc[::50, C.TARGET] = np.nan
    frame = spark.createDataFrame(rows)
    folder = tmp_path_factory.mktemp("planted")
    frame.replace(float("nan"), None, subset=[C.TARGET]).write.parquet(str(folder / "article_records.parquet"))
    return str(folder)


def test_t_quantile_equals_the_tables():
    assert [t_quantile(0.975, n) for n in (1, 10, 1e6)] == pytest.approx([12.7062047, 2.2281389, 1.9599664], rel=1e-6)
    assert t_quantile(0.5, 5) == pytest.approx(0, abs=1e-9)


def test_intervals_hold_their_share_of_new_articles(spark, base):
    rows = forecasts.prediction_intervals(spark, base).toPandas()
    fitted = rows[rows.is_train & rows.shares.notna()]
    assert len(rows) == 1500 and fitted.leverage.sum() == pytest.approx(36) and fitted.leverage.max() <= 1
    test = rows[~rows.is_train & rows.shares.notna()]
    assert ((test.shares > test.lower) & (test.shares < test.upper)).mean() == pytest.approx(0.95, abs=0.03)
    train = linear.complete_articles(spark, base).where("is_train").toPandas()
    design = np.column_stack([np.ones(len(train)), train[C.DUMMY_LAYOUT[:-1]].to_numpy(float)])
    expected = np.einsum("ij,jk,ik->i", design, np.linalg.inv(design.T @ design), design)
    assert np.sort(fitted.leverage) == pytest.approx(np.sort(expected), rel=1e-6)


def test_lift_puts_the_highest_predictions_first(spark):
    rng = np.random.default_rng(4)
    rows = pd.DataFrame({C.KEY: np.arange(1003) // 2, C.CRAWLED_AT: [dt.datetime(2026, 1, 1) + dt.timedelta(days=int(d)) for d in rng.integers(0, 9, 1003)],
                         "prediction": rng.integers(0, 60, 1003).astype(float), C.TARGET: rng.integers(0, 99, 1003).astype(float)})
    got = forecasts.lift_by_decile(spark.createDataFrame(rows)).toPandas()
    once = rows.sort_values([C.CRAWLED_AT, "prediction", C.TARGET]).groupby(C.KEY).tail(1).sort_values(["prediction", C.KEY], ascending=[False, True])
    decile = np.ceil(10 * np.arange(1, len(once) + 1) / len(once))
    expected = once.groupby(decile).agg(n=(C.KEY, "size"), p=("prediction", "mean"), s=(C.TARGET, "mean"), held=(C.TARGET, "sum"))
    assert got.decile.tolist() == list(range(1, 11)) and got.n_articles.tolist() == expected.n.tolist()
    assert got.mean_prediction.tolist() == pytest.approx(expected.p.tolist()) and got.mean_shares.tolist() == pytest.approx(expected.s.tolist())
    assert got.captured.tolist() == pytest.approx((expected.held.cumsum() / expected.held.sum()).tolist()) and got.captured.iloc[-1] == 1
    assert forecasts.lift_by_decile(spark.createDataFrame(rows).limit(0)).isEmpty()


def test_growth_forecast_recovers_the_planted_rule(spark, tmp_path):
    """Made-up articles whose last shares are 3 * (1 + first) ** 0.9 * days ** 0.5 - 1."""
    rng, crawls, start = np.random.default_rng(5), [], dt.datetime(2026, 1, 1)
    for article in range(600):
        first, days = float(rng.integers(0, 5000)), float(rng.uniform(0.1, 90))
        last = 3 * (1 + first) ** 0.9 * days**0.5 - 1
        crawls += [(article, start, first), (article, start, first / 2), (article, start + dt.timedelta(days=days / 2), last / 3), (article, start + dt.timedelta(days=days), last)]
    crawls += [(900, start, 5.0), (901, start, 5.0), (901, start + dt.timedelta(days=1), None)]
    rows = pd.DataFrame(crawls, columns=[C.KEY, C.CRAWLED_AT, C.TARGET])
    rest = planted_articles(len(rows)).drop(columns=list(rows))
    folder = write_articles(spark, pd.concat([rows, rest], axis=1)[C.RECORD_COLUMNS], tmp_path / "growth")
    got = forecasts.early_share_forecast(spark, folder, str(tmp_path / "errors")).toPandas()
    assert len(got) == 600 and got.forecast.tolist() == pytest.approx(got.last_shares.tolist(), rel=1e-3, abs=1e-2)
    errors = spark.read.parquet(str(tmp_path / "errors")).first()
    assert errors.n_test == (~got.is_train).sum() and errors.forecast_log_rmse < 0.01 < errors.no_growth_log_rmse


def test_correlations_equal_pandas(spark):
    rng = np.random.default_rng(6)
    rows = pd.DataFrame({"id": np.arange(700), "a": rng.normal(size=700), "b": rng.integers(0, 4, 700).astype(float), "k": 1.0})
    rows["c"] = np.exp(rows.a * 3) + rows.b
    rows.loc[:250, "b"] = 0.0  # a value that a third of the rows hold
    cols = ["a", "b", "k", "c"]
    got = forecasts.correlations(spark.createDataFrame(rows), cols, "id").collect()
    assert [(r.feature_a, r.feature_b) for r in got] == [("a", "b"), ("a", "k"), ("a", "c"), ("b", "k"), ("b", "c"), ("k", "c")]
    ranks = rows[cols].rank()
    for r in got:
        if "k" in (r.feature_a, r.feature_b):
            assert (r.pearson, r.spearman) == (None, None)
        else:
            assert r.pearson == pytest.approx(np.corrcoef(rows[r.feature_a], rows[r.feature_b])[0, 1])
            assert r.spearman == pytest.approx(np.corrcoef(ranks[r.feature_a], ranks[r.feature_b])[0, 1])
        assert r.n_articles == 700


def test_values_that_many_rows_share_are_not_joined_by_value(spark):
    rng = np.random.default_rng(8)
    rows = pd.DataFrame({"id": np.arange(3000), "a": rng.normal(size=3000), "b": rng.integers(0, 900, 3000).astype(float)})
    rows.loc[rows.id % 10 > 0, "a"] = 0.0
    ranked = forecasts.ranked_values(spark.createDataFrame(rows), ["a", "b"], "id", len(rows))
    got = ranked.toPandas().sort_values("id")
    assert np.array_equal(got[["a", "b"]], rows[["a", "b"]].rank())
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and plan.count("rightHint=(strategy=broadcast)") >= 2


def test_ranks_come_from_values_that_were_put_in_order_once(spark):
    """Values that two rows share, and both zeros, take the mean of their places."""
    rows = pd.DataFrame({"id": np.arange(2500), "a": np.arange(2500) // 2 * 0.5, "b": np.where(np.arange(2500) % 3, 0.0, -0.0)})
    ranked = forecasts.ranked_values(spark.createDataFrame(rows), ["a", "b"], "id", len(rows))
    got = ranked.toPandas().sort_values("id")
    assert np.array_equal(got[["a", "b"]], rows[["a", "b"]].rank())
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(slot" in plan and not re.search(r"windowspecdefinition\([^)]*value#", plan)
    assert len(re.findall(r"Relation \[[^]]*cnt#", plan)) == 5


def test_monthly_sums_go_by_arrival_in_utc(spark):
    rows = [("2026-01-31 23:59:59", 10.0, 7.0), ("2026-01-01 00:00:00", 4.0, 5.0), ("2026-02-01 00:00:00", 1.0, 1.0)]
    scored = spark.createDataFrame(rows, "at string, shares double, prediction double").selectExpr("timestamp(at || ' UTC') arrived_at", "shares", "prediction")
    got = {r.month.month: tuple(r)[1:] for r in monthly_sums(scored, 6.0).collect()}
    assert got == {1: (2, 14.0, 12.0, 4.0, 6.0), 2: (1, 1.0, 1.0, 0.0, 5.0)}
