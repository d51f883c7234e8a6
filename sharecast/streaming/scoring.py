"""Continuous scoring of landing feature files with a saved model.

The model (feature stages and estimator, written by ``PipelineModel.save``) is loaded once and
stays fixed while the stream runs. Each batch is parsed like the batch ingest, given the
cleaning's integer truncation, filtered to non-empty complete rows and scored.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.operators.cleaning import cast_to_int, complete_rows
from sharecast.sources import feed
from sharecast.streaming.feed_ingest import feed_stream
from sharecast.streaming.sinks import batch_name, read_batches, run_available, write_batch

SCORES = "scores"
SCORES_SCHEMA = "file_name string, line_no int, url string, prediction double"


def scorable_loaded(loaded: DataFrame) -> DataFrame:
    """Loaded feed rows, truncated like the cleaned table, with a body over ten words and no null feature."""
    rows = cast_to_int(loaded)
    return complete_rows(rows.where(F.col("n_tokens_content") > 10), C.FEATURES)


def scorable_rows(classified: DataFrame) -> DataFrame:
    """The scorable rows of a classified feed."""
    return scorable_loaded(feed.loaded_rows(classified))


def run_scoring(spark: SparkSession, model_path: str, landing_dir: str, out_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int = 100) -> None:
    model = PipelineModel.load(model_path)

    def score(batch: DataFrame, batch_id: int) -> None:
        # Cached, the parsed batch is a leaf for the optimizer under the cleaning and scoring steps.
        loaded = feed.loaded_rows(feed.classify_lines(batch)).persist()
        try:
            scored = model.transform(scorable_loaded(loaded))
            write_batch(scored.select("file_name", "line_no", C.URL, "prediction"), os.path.join(out_dir, SCORES), batch_name(batch, batch_id))
        finally:
            loaded.unpersist()

    writer = (
        feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(score)
        .option("checkpointLocation", checkpoint_dir)
    )
    run_available(writer)


def scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, SCORES), SCORES_SCHEMA)
