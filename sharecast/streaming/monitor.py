"""How well a served model predicts the articles that arrive, month by month.

Each micro-batch of whole feature files is parsed and scored like in the scoring stream, and leaves
one row of sums per month. Reading the table adds them up, so neither the order of files nor the cut
into batches matters, and a batch that runs again replaces its own sums.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import columns as C
from sharecast.functions.expressions import utc_month
from sharecast.sources import feed
from sharecast.streaming.feed_ingest import feed_stream
from sharecast.streaming.scoring import scorable_loaded
from sharecast.streaming.sinks import batch_name, read_batches, run_available, write_batch

SUMS = ["shares", "prediction", "error", "baseline_error"]
SCHEMA = "month date, n_scored bigint, " + ", ".join(f"sum_{s} double" for s in SUMS)


def monthly_sums(scored: DataFrame, baseline: float) -> DataFrame:
    """Sums per month of arrival over scored rows; ``baseline`` is the guess that the model should beat."""
    terms = {"shares": F.col(C.TARGET), "prediction": F.col("prediction"), "error": F.abs(F.col(C.TARGET) - F.col("prediction")),
             "baseline_error": F.abs(F.col(C.TARGET) - F.lit(baseline))}
    return scored.groupBy(utc_month("arrived_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_scored"), *[F.sum(terms[s]).alias(f"sum_{s}") for s in SUMS])


def run_monitor(spark: SparkSession, model_path: str, baseline: float, landing_dir: str, table_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int = 100) -> None:
    """Score every landed file that was not scored yet; the model stays as it was saved."""
    model = PipelineModel.load(model_path)

    def score(batch: DataFrame, batch_id: int) -> None:
        # Cached, the parsed batch is a leaf for the optimizer under the cleaning and scoring steps.
        loaded = feed.classify_lines(batch).where("status = 'loaded'").select(*feed.INGEST_COLUMNS, "arrived_at").persist()
        try:
            write_batch(monthly_sums(model.transform(scorable_loaded(loaded)), baseline), table_dir, batch_name(batch, batch_id))
        finally:
            loaded.unpersist()

    run_available(
        feed_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(score).option("checkpointLocation", checkpoint_dir)
    )


def monthly_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """(month, n_scored, mean_shares, mean_prediction, mae, baseline_mae) over everything scored so far."""
    n = F.sum("n_scored")
    names = dict(zip(SUMS, ["mean_shares", "mean_prediction", "mae", "baseline_mae"]))
    return read_batches(spark, table_dir, SCHEMA).groupBy("month").agg(
        n.cast("bigint").alias("n_scored"), *[(F.sum(f"sum_{s}") / n).alias(name) for s, name in names.items()])
