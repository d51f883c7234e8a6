"""What the linear model's predictions are worth: intervals, lift, growth after the first crawl, related features."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.distributions import t_quantile
from sharecast.operators.cleaning import all_finite
from sharecast.operators.linear import inverse_products, least_squares
from sharecast.operators.moments import Moments, moments_by, total
from sharecast.operators.ranking import mean_ranks, sorted_parts, with_position, with_running_count
from sharecast.operators.split import with_keyed_split
from sharecast.plans import inputs as I
from sharecast.plans.linear import COLUMNS, JUDGED_SLOTS, complete_articles
from sharecast.plans.regression import batch_article_scoring
from sharecast.session import fresh_dir

CONFIDENCE = 0.95
# A column has fewer values than this that are each held by more than one row in as many.
COMMON_VALUES = 1000
INTERVAL_COLUMNS = ["prediction", "leverage", "lower", "upper"]


def with_intervals(rows: DataFrame, train: Moments, slots: list[str], target: str) -> DataFrame:
    """Add each row's least-squares prediction, its leverage and the ends of its 95% interval.

    Leverage says how unlike the training rows a row is: theirs sum to the number of terms, and rows
    above 1 have no like among them. With no more training rows than terms the four are null.
    """
    free = train.n - len(slots) - 1
    if free <= 0:
        return rows.withColumns({c: F.lit(None).cast("double") for c in INTERVAL_COLUMNS})
    fit, inverse, mean = least_squares(train, slots, target), inverse_products(train, slots), train.mean[train.at(slots)]
    reach, noise = t_quantile((1 + CONFIDENCE) / 2, free), fit.squared_error(train, target) / free

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design = np.column_stack([batch.column(s).to_numpy(zero_copy_only=False) for s in slots]).astype(np.float64)
            apart = design - mean
            leverage = 1 / train.n + np.einsum("ij,jk,ik->i", apart, inverse, apart, optimize=True)
            prediction = fit.intercept + design @ fit.coefficients
            width = reach * np.sqrt(noise * (1 + leverage))
            added = map(pa.array, (prediction, leverage, prediction - width, prediction + width))
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *INTERVAL_COLUMNS])

    return rows.mapInArrow(score, rows.select("*", *[F.lit(None).cast("double").alias(c) for c in INTERVAL_COLUMNS]).schema)


def prediction_intervals(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write every usable record's predicted shares with a 95% interval and its leverage; return the table."""
    rows = complete_articles(spark, base_dir, all_finite, C.FEATURES)
    train = total(moments_by(rows.where(F.col("is_train") & F.col(C.TARGET).isNotNull()), COLUMNS, F.lit(0)).values(), COLUMNS)
    path = table_dir or fresh_dir(spark, "tables", "prediction_intervals")
    scored = with_intervals(rows, train, JUDGED_SLOTS, C.TARGET)
    scored.select(C.KEY, C.CRAWLED_AT, "is_train", C.TARGET, *INTERVAL_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def lift_by_decile(scored: DataFrame) -> DataFrame:
    """(decile, n_articles, mean_prediction, mean_shares, captured) from rows of article_id, crawled_at, prediction, shares.

    An article counts by its latest crawl, ties by the largest prediction and then shares. Decile 1
    holds the highest predictions; ``captured`` is the part of all shares up to a decile.
    """
    latest = F.max(F.struct(C.CRAWLED_AT, "prediction", C.TARGET)).alias("latest")
    articles = scored.where(all_finite([C.TARGET, "prediction"])).groupBy(C.KEY).agg(latest).select(C.KEY, "latest.prediction", f"latest.{C.TARGET}")
    ranked = with_position(I.materialize(sorted_parts(articles, [F.desc("prediction"), F.asc(C.KEY)]), "ranked_predictions"))
    deciles = ranked.groupBy(F.ceil(F.col("position") * 10 / F.col("n")).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("n_articles"), F.avg("prediction").alias("mean_prediction"), F.avg(C.TARGET).alias("mean_shares"), F.sum(C.TARGET).alias("held")
    )
    # Ten rows at most; summed on the way down, so that the last part is exactly 1.
    up_to, rows, out = 0.0, deciles.orderBy("decile").collect(), []
    everything = sum(r.held for r in rows)
    for r in rows:
        up_to += r.held
        out.append((r.decile, r.n_articles, r.mean_prediction, r.mean_shares, up_to / everything if everything else None))
    return scored.sparkSession.createDataFrame(out, "decile int, n_articles bigint, mean_prediction double, mean_shares double, captured double")


def prediction_lift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual shares of held-out articles in ten groups, from the highest predictions to the lowest."""
    return lift_by_decile(batch_article_scoring(spark, base_dir).where("not is_train"))


def first_and_last_crawl(rows: DataFrame) -> DataFrame:
    """(article_id, first_shares, last_shares, days) of articles crawled at two times or more.

    Of several rows at one time the largest shares count. Both ends come from one aggregate, so an
    article that is crawled without end is summed up before it is moved.
    """
    seconds = F.unix_micros(C.CRAWLED_AT) / 1e6
    ends = rows.groupBy(C.KEY).agg(
        F.max(F.struct((-seconds).alias("at"), C.TARGET)).alias("first"), F.max(F.struct(seconds.alias("at"), C.TARGET)).alias("last")
    )
    days = (F.col("last.at") + F.col("first.at")) / 86_400
    return ends.select(C.KEY, F.col(f"first.{C.TARGET}").alias("first_shares"), F.col(f"last.{C.TARGET}").alias("last_shares"), days.alias("days")).where("days > 0")


def early_share_forecast(spark: SparkSession, base_dir: str, report_dir: str | None = None) -> DataFrame:
    """Forecast every article's shares at its last crawl from those at its first and the time between.

    The held-out error of the forecast, beside that of assuming no growth, is written to ``report_dir``
    (a new folder when not given). Without training articles there are no forecasts (null).
    """
    rows = I.cleaned(spark, base_dir).select(C.KEY, C.CRAWLED_AT, C.TARGET).where(all_finite([C.TARGET]) & (F.col(C.TARGET) >= 0))
    ends = with_keyed_split(first_and_last_crawl(rows), C.KEY, I.SPLIT_SEED)
    names = ["log_first", "log_days", "log_last"]
    logs = {"log_first": F.log1p("first_shares"), "log_days": F.log("days"), "log_last": F.log1p("last_shares")}
    articles = I.materialize(ends.withColumns(logs), "article_growth")
    train = total(moments_by(articles.where("is_train"), names, F.lit(0)).values(), names)
    forecast = F.lit(None).cast("double")
    if train.n:
        fit = least_squares(train, names[:2], "log_last")
        forecast = F.expm1(F.lit(fit.intercept) + F.col("log_first") * float(fit.coefficients[0]) + F.col("log_days") * float(fit.coefficients[1]))
    out = articles.select(C.KEY, "is_train", "first_shares", "last_shares", "days", forecast.alias("forecast"))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.log1p("last_shares") - F.log1p(guess), 2)))
    out.where("not is_train").agg(
        F.count(F.lit(1)).alias("n_test"), error("forecast").alias("forecast_log_rmse"), error("first_shares").alias("no_growth_log_rmse")
    ).write.parquet(report_dir or fresh_dir(spark, "tables", "early_share_errors"))
    return out


def _correlations(moments: Moments) -> np.ndarray:
    spread = np.sqrt(np.diag(moments.products))
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.clip(moments.products / np.outer(spread, spread), -1, 1)


def ranked_values(rows: DataFrame, cols: list[str], key: str, n: int) -> DataFrame:
    """The ``n`` rows with each value of ``cols`` replaced by its rank in its column.

    A value that many rows share would bring them all to one task of a join by value. Such values are
    few, so every task gets a copy of their ranks, and only rarer values are joined by value.
    """
    long = rows.select(key, F.explode(F.array(*[F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)])).alias("v"))
    long = long.select(key, "v.*")
    counts = long.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("cnt"))
    parts = sorted_parts(counts, [F.col("slot"), F.col("value")]).drop("within")
    counts = I.materialize(with_running_count(parts), "value_counts")
    ranks = mean_ranks(counts)
    # The count is compared with a number, so that the scan can skip pages without common values.
    is_common = F.col("cnt") > n // COMMON_VALUES
    common, rare = F.broadcast(ranks.where(is_common).drop("cnt")), ranks.where(~is_common).drop("cnt")
    not_common = long.join(F.broadcast(counts.where(is_common).select("slot", "value")), ["slot", "value"], "left_anti")
    found = long.join(common, ["slot", "value"]).unionByName(not_common.join(rare, ["slot", "value"]))
    # Narrow rows are moved to their key before they become one wide row.
    of_column = [F.max(F.when(F.col("slot") == i, F.col("rank"))).alias(c) for i, c in enumerate(cols)]
    return found.select(key, "slot", "rank").repartition(key).groupBy(key).agg(*of_column)


def correlations(rows: DataFrame, cols: list[str], key: str) -> DataFrame:
    """(feature_a, feature_b, n_articles, pearson, spearman) for every two columns; ``rows`` has one row per ``key``.

    Ranks come from the counts of every value, so equal values are ranked once. A constant or empty
    column has no correlations (null).
    """
    whole = lambda df: total(moments_by(df, cols, F.lit(0)).values(), cols)
    values = whole(rows)
    spearman = _correlations(whole(I.materialize(ranked_values(rows, cols, key, values.n), "ranked_values")))
    pearson = _correlations(values)
    number = lambda x: None if math.isnan(x) else float(x)
    out = [(cols[i], cols[j], values.n, number(pearson[i, j]), number(spearman[i, j])) for i, j in combinations(range(len(cols)), 2)]
    return rows.sparkSession.createDataFrame(out, "feature_a string, feature_b string, n_articles bigint, pearson double, spearman double")


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly every two numeric features, and each feature and shares, move together; an article counts once."""
    cols = [*C.NUMERIC_FEATURES, C.TARGET]
    rows = I.cleaned(spark, base_dir).where(all_finite(cols))
    # The smallest of the latest rows: negated time comes first, then the columns in order.
    latest = F.min(F.struct((-F.unix_micros(C.CRAWLED_AT)).alias("age"), *cols)).alias("latest")
    articles = rows.groupBy(C.KEY).agg(latest).select(C.KEY, *[f"latest.{c}" for c in cols])
    return correlations(I.materialize(articles, "latest_articles"), cols, C.KEY)
