"""Feature preparation: decoded categories, scaling, indexing, vector layouts and the F-test filter.

Fitted stages (scaler, indexers, selector) learn from training rows only and then apply to any
rows. Vectors keep their ML attribute metadata from assembly to the estimator, so trees see the
category-index slots as categorical.
"""

from __future__ import annotations

import math

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, StringIndexerModel, UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.categories import FlagGroup, decode_one_hot
from sharecast.functions.distributions import f_upper_tail

DUMMY = "dummy"
INDEXED = "indexed"
LAYOUT_COLUMN = {DUMMY: "dummy_features", INDEXED: "indexed_features"}
LAYOUT_SLOTS = {DUMMY: C.DUMMY_LAYOUT, INDEXED: C.INDEXED_LAYOUT}
SELECTED = "selected_features"
NUMERIC_VECTOR = "numeric_features"
CATEGORY_COLUMNS = [C.CHANNEL_GROUP, C.WEEKDAY_GROUP]
INDEX_SUFFIX = "_idx"


def with_categories(df: DataFrame, groups: dict[str, FlagGroup]) -> DataFrame:
    """Add ``data_channel`` and ``weekday`` decoded from their flag groups (first set flag wins)."""
    return df.withColumns({name: decode_one_hot(groups[name]) for name in CATEGORY_COLUMNS})


def numeric_assembler(out: str = NUMERIC_VECTOR) -> VectorAssembler:
    return VectorAssembler(inputCols=C.NUMERIC_FEATURES, outputCol=out, handleInvalid="keep")


def layout_slots(layout: str, drop_last: bool = False) -> list[str]:
    """Slot names of a layout; ``drop_last`` leaves out the last flag of each dummy group."""
    dropped = {C.CHANNEL_FLAGS[-1], C.WEEKDAY_FLAGS[-1]} if drop_last else set()
    return [slot for slot in LAYOUT_SLOTS[layout] if slot not in dropped]


def feature_stages(layout: str, drop_last: bool = False) -> list:
    """Unfitted stages that build one layout from a cleaned, decoded table.

    dummy:   23 standardized numerics, then the 13 raw flags (36 slots). With ``drop_last``, the
             last channel and weekday are the level that the other flags' coefficients compare with.
    indexed: 23 standardized numerics, then the channel and weekday indexes (25 slots).
    """
    stages: list = [
        numeric_assembler(),
        StandardScaler(inputCol=NUMERIC_VECTOR, outputCol="scaled_numeric", withMean=True, withStd=True),
    ]
    if layout == DUMMY:
        stages.append(VectorAssembler(inputCols=["scaled_numeric"] + [f for f in layout_slots(layout, drop_last) if f in C.FLAGS], outputCol=LAYOUT_COLUMN[DUMMY]))
    elif layout == INDEXED:
        stages.append(
            StringIndexer(
                inputCols=CATEGORY_COLUMNS,
                outputCols=[c + INDEX_SUFFIX for c in CATEGORY_COLUMNS],
                handleInvalid="keep",
                stringOrderType="frequencyDesc",
            )
        )
        stages.append(
            VectorAssembler(
                inputCols=["scaled_numeric"] + [c + INDEX_SUFFIX for c in CATEGORY_COLUMNS],
                outputCol=LAYOUT_COLUMN[INDEXED],
            )
        )
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return stages


@dataclass
class FittedFeatures:
    """A fitted feature pipeline and where its output lives."""

    model: PipelineModel
    layout: str
    select: bool
    drop_last: bool = False

    @property
    def features_col(self) -> str:
        return SELECTED if self.select else LAYOUT_COLUMN[self.layout]

    @property
    def slot_names(self) -> list[str]:
        names = layout_slots(self.layout, self.drop_last)
        if not self.select:
            return list(names)
        return [names[i] for i in self.selected_slots]

    @property
    def selected_slots(self) -> list[int]:
        if not self.select:
            return list(range(len(layout_slots(self.layout, self.drop_last))))
        return sorted(int(i) for i in self.model.stages[-1].selectedFeatures)

    def category_levels(self) -> int:
        """Largest number of categories of an index slot (unseen/null level included)."""
        if self.layout != INDEXED:
            return 0
        indexer = next(stage for stage in self.model.stages if isinstance(stage, StringIndexerModel))
        return max(len(labels) + 1 for labels in indexer.labelsArray)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


class EmptySelectionError(ValueError):
    """The F-test kept no feature, so no model can be fitted on the selection."""


def fit_features(train: DataFrame, layout: str, select: bool = False, selection_target: str = C.TARGET,
                 drop_last: bool = False) -> FittedFeatures:
    """Fit the layout's stages on training rows. An empty F-test selection is an error.

    Rows that bring their numeric features as one vector are not assembled again.
    """
    stages = feature_stages(layout, drop_last)
    if NUMERIC_VECTOR in train.columns:
        stages = stages[1:]
    fitted = FittedFeatures(Pipeline(stages=stages).fit(train), layout, False, drop_last)
    return with_selection(fitted, fitted.transform(train), selection_target) if select else fitted


def with_selection(fitted: FittedFeatures, train: DataFrame, target: str = C.TARGET, alpha: float = 0.05) -> FittedFeatures:
    """Add an F-test filter to fitted features: it keeps the slots with p < ``alpha`` against ``target``.

    ``train`` are training rows that the fitted stages have transformed.
    """
    selector = UnivariateFeatureSelector(
        featuresCol=fitted.features_col, outputCol=SELECTED, labelCol=target, selectionMode="fpr"
    ).setFeatureType("continuous").setLabelType("continuous").setSelectionThreshold(alpha)
    selected = FittedFeatures(PipelineModel(fitted.model.stages + [selector.fit(train)]), fitted.layout, True, fitted.drop_last)
    if not selected.selected_slots:
        raise EmptySelectionError(f"the F-test kept no slot of the {fitted.layout} layout")
    return selected


def layout_arrays(df: DataFrame) -> DataFrame:
    """Replace the two layout vectors with ``array<double>`` columns of the same names."""
    return df.withColumns({col: vector_to_array(col) for col in LAYOUT_COLUMN.values() if col in df.columns})


def standardization_stats(train: DataFrame, cols: list[str] = C.NUMERIC_FEATURES) -> DataFrame:
    """Mean and sample deviation of each column over the given rows: (column_name, slot, mean, stddev).

    One aggregate pass; the result is one row per column.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    wide = train.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(i).alias("slot"),
                    F.col(f"m_{c}").cast("double").alias("mean"),
                    F.col(f"s_{c}").cast("double").alias("stddev"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return wide.select(stacked.alias("s")).select("s.*")


def category_index_table(train: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Index of each category value by falling training count, ties by value; null/unseen get k.

    Returns (column_name, value, n, idx) with one extra row per column for null, whose n counts
    the null training rows and whose idx is k, the number of distinct non-null values.
    """
    stacked = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("s")
    ).select("s.*")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return _rank_levels(counts, ["column_name"], "value")


def _rank_levels(counts: DataFrame, part: list[str], value: str) -> DataFrame:
    from pyspark.sql import Window

    by_part = Window.partitionBy(*part)
    ranked = Window.partitionBy(*part).orderBy(F.col("is_null"), F.desc("n"), F.col(value))
    return (
        counts.withColumn("is_null", F.col(value).isNull())
        .withColumn("k", F.sum((~F.col("is_null")).cast("int")).over(by_part))
        .withColumn("rank", F.row_number().over(ranked) - 1)
        .withColumn("idx", F.when(F.col("is_null"), F.col("k")).otherwise(F.col("rank")).cast("double"))
        .select(*part, value, "n", "idx")
        .unionByName(
            # A null row for every part, even when the training rows hold no null.
            counts.groupBy(*part)
            .agg(
                F.sum(F.when(F.col(value).isNotNull(), 1).otherwise(0)).cast("double").alias("idx"),
                F.max(F.when(F.col(value).isNull(), F.col("n"))).alias("n_null"),
            )
            .where(F.col("n_null").isNull())
            .select(*part, F.lit(None).cast("string").alias(value), F.lit(0).cast("bigint").alias("n"), "idx")
        )
    )


def label_index_table(train: DataFrame, label: str) -> DataFrame:
    """Class index of each label by falling training count, ties by name; null/unseen get k."""
    counts = train.groupBy(F.col(label).alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn("part", F.lit(0))
    return _rank_levels(counts, ["part"], "value").select(F.col("value").alias(label), "n", "idx")


def ftest_table(train: DataFrame, slots: list[str], target: str = C.TARGET, alpha: float = 0.05) -> DataFrame:
    """Univariate F-test of each slot column against a continuous target over the given rows.

    r is the Pearson correlation, F = r^2 (n - 2) / (1 - r^2) and the p-value is the upper tail of
    F(1, n - 2). Correlation does not change under standardization, so the raw columns give the
    statistics of the scaled layout. One aggregate pass computes every r; only the 36 numbers
    reach the driver. A constant slot has no r: null F and p, not selected.
    """
    y = F.col(target).cast("double")

    def correlation(c: str):
        # corr() divides by zero on a constant slot under ANSI mode; try_divide gives null instead.
        x = F.col(c).cast("double")
        return F.try_divide(F.covar_samp(x, y), F.sqrt(F.var_samp(x) * F.var_samp(y)))

    row = train.agg(F.count(F.lit(1)).alias("n"), *[correlation(c).alias(f"r{i}") for i, c in enumerate(slots)]).first()
    n = row["n"]
    out = []
    for i, name in enumerate(slots):
        r = row[f"r{i}"]
        f_stat = p_value = None
        if r is not None and not math.isnan(r) and n > 2:
            r2 = min(r * r, 1.0)
            f_stat = math.inf if r2 >= 1.0 else r2 * (n - 2) / (1.0 - r2)
            p_value = f_upper_tail(f_stat, 1.0, n - 2.0)
        out.append((i, name, f_stat, p_value, p_value is not None and p_value < alpha))
    return train.sparkSession.createDataFrame(
        out, "slot int, feature_name string, f_stat double, p_value double, selected boolean"
    )
