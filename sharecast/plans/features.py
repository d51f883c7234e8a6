"""Feature jobs: raw vectors, training-part scaling and indexing, the feature table and the F-test."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.operators.cleaning import complete_rows
from sharecast.operators.features import (
    CATEGORY_COLUMNS,
    INDEX_SUFFIX,
    category_index_table,
    ftest_table,
    layout_arrays,
    numeric_assembler,
    standardization_stats,
)
from sharecast.plans import inputs as I
from sharecast.plans.sql_parts import CHANNEL_SQL, CLEANED_CTE, WEEKDAY_SQL, bucket_sql, not_null_sql
from sharecast.session import fresh_dir


def _array_of(cols: list[str]):
    return F.array(*[F.col(c).cast("double") for c in cols])


def numeric_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 23 numeric features of each complete cleaned record as one ordered vector."""
    rows = complete_rows(I.cleaned(spark, base_dir), C.NUMERIC_FEATURES)
    return rows.select(C.KEY, C.CRAWLED_AT, _array_of(C.NUMERIC_FEATURES).alias("numeric_features"))


def dummy_flag_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six channel and seven weekday flags of each complete cleaned record as one 13-slot vector."""
    rows = complete_rows(I.cleaned(spark, base_dir), C.FLAGS)
    return rows.select(C.KEY, C.CRAWLED_AT, _array_of(C.FLAGS).alias("flags"))


def _training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.modelling_rows(spark, base_dir).where(F.col("is_train"))


def numeric_standardization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training mean and sample deviation of each numeric feature."""
    return standardization_stats(_training_rows(spark, base_dir), C.NUMERIC_FEATURES)


def category_indexing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-fitted index of each decoded channel and weekday value."""
    return category_index_table(_training_rows(spark, base_dir), CATEGORY_COLUMNS)


def ftest_feature_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """F-test of every dummy-layout slot against shares on the training rows, kept at 5%."""
    return ftest_table(_training_rows(spark, base_dir), C.DUMMY_LAYOUT, C.TARGET)


def both_layouts_pipeline() -> Pipeline:
    """Scaling, indexing and both vector layouts in one pipeline."""
    return Pipeline(
        stages=[
            numeric_assembler("numeric_features"),
            StandardScaler(inputCol="numeric_features", outputCol="scaled_numeric", withMean=True, withStd=True),
            StringIndexer(
                inputCols=CATEGORY_COLUMNS,
                outputCols=[c + INDEX_SUFFIX for c in CATEGORY_COLUMNS],
                handleInvalid="keep",
                stringOrderType="frequencyDesc",
            ),
            VectorAssembler(inputCols=["scaled_numeric"] + C.FLAGS, outputCol="dummy_features"),
            VectorAssembler(
                inputCols=["scaled_numeric"] + [c + INDEX_SUFFIX for c in CATEGORY_COLUMNS], outputCol="indexed_features"
            ),
        ]
    )


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-article feature rows: decoded categories and both layouts, fitted on training rows only."""
    rows = I.modelling_rows(spark, base_dir, require_target=False)
    model = both_layouts_pipeline().fit(rows.where(F.col("is_train")))
    out = layout_arrays(model.transform(rows)).select(
        C.KEY, C.CRAWLED_AT, "is_train", "data_channel", "weekday", "dummy_features", "indexed_features"
    )
    path = fresh_dir(spark, "tables", "feature_table")
    out.write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) stating what the jobs above return; the tests compare the two.
NUMERIC_VECTORS_SQL = f"""WITH {CLEANED_CTE}
SELECT article_id, crawled_at, [{', '.join(f'CAST({c} AS DOUBLE)' for c in C.NUMERIC_FEATURES)}] AS numeric_features
FROM cleaned WHERE {not_null_sql(C.NUMERIC_FEATURES)}
"""

FLAG_VECTORS_SQL = f"""WITH {CLEANED_CTE}
SELECT article_id, crawled_at, [{', '.join(f'CAST({c} AS DOUBLE)' for c in C.FLAGS)}] AS flags
FROM cleaned WHERE {not_null_sql(C.FLAGS)}
"""

_TRAINING = f"""WITH {CLEANED_CTE},
train AS (
  SELECT *, {CHANNEL_SQL} AS data_channel, {WEEKDAY_SQL} AS weekday FROM cleaned
  WHERE {not_null_sql(C.FEATURES + [C.TARGET])} AND {bucket_sql('article_id')} < 7000
)"""

STANDARDIZATION_SQL = _TRAINING + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS slot, avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev FROM train"
    for i, c in enumerate(C.NUMERIC_FEATURES)
)

CATEGORY_INDEX_SQL = f"""{_TRAINING},
s AS (SELECT 'data_channel' AS column_name, data_channel AS value FROM train
      UNION ALL SELECT 'weekday', weekday FROM train),
c AS (SELECT column_name, value, count(*) AS n FROM s GROUP BY ALL),
k AS (SELECT column_name, count(value) AS k FROM c GROUP BY column_name)
SELECT c.column_name, value, n,
       CAST(CASE WHEN value IS NULL THEN k.k
            ELSE row_number() OVER (PARTITION BY c.column_name, value IS NULL ORDER BY n DESC, value) - 1 END AS DOUBLE) AS idx
FROM c JOIN k USING (column_name)
UNION ALL
SELECT column_name, NULL, 0, CAST(k AS DOUBLE) FROM k
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.column_name = k.column_name AND c.value IS NULL)
"""
