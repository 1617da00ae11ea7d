"""Daily model quality metrics, updated incrementally as scores arrive.

No watermark is set, because late-arriving scores must always count towards their event date. State
is limited to a few aggregates per date and model, and each batch writes only the dates it updated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import cols
from tabforge.metrics.classification import binary_outcomes, share
from tabforge.metrics.regression import regression_metrics
from tabforge.plans.tasks import RATING_PREDICTIONS
from tabforge.sources.outputs import JobOutput
from tabforge.sources.schemas import TABLE_SCHEMAS
from tabforge.sources.tables import table_path
from tabforge.streaming.files import process_available_batches, read_stream, utc_date
from tabforge.streaming.sinks import UpsertTable

DATE_MODEL_KEY = ["score_date", "model_name"]


def stream_class_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each binary classifier's positive-class recall and F1 per UTC day."""
    return monitor_classifiers(spark, table_path(data_dir, "binary_scores"), output_dir)


def stream_regression_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each rating model's mean residual, MAE and RMSE per UTC day."""
    return monitor_regressors(spark, table_path(data_dir, "rating_scores"), output_dir)


def monitor_classifiers(
    spark: SparkSession, scores_path: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the ``daily_metrics`` table for the binary classifiers."""
    scores = _read_scores_with_date(spark, scores_path, "binary_scores").filter(
        F.col("true_label").isin(0, 1) & F.col("predicted_label").isin(0, 1)
    )
    tp, fp, fn, tn = cols(["tp", "fp", "fn", "tn"])
    metrics_df = binary_outcomes(
        scores, "true_label", "predicted_label", DATE_MODEL_KEY
    ).select(
        *DATE_MODEL_KEY,
        (tp + fp + fn + tn).alias("n"),
        tp,
        fp,
        fn,
        share(tp, tp + fn).alias("recall_1"),
        share(2 * tp, 2 * tp + fp + fn).alias("f1_1"),
    )
    return _upsert_daily_metrics(
        metrics_df, JobOutput.of(spark, "stream_class_monitor", output_dir)
    )


def monitor_regressors(
    spark: SparkSession, scores_path: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the ``daily_metrics`` table for the rating models."""
    scores = _read_scores_with_date(spark, scores_path, "rating_scores")
    metrics_df = regression_metrics(
        scores, "actual_rating", RATING_PREDICTIONS, ["score_date"]
    ).select(*DATE_MODEL_KEY, "n", "mean_residual", "mae", "rmse")
    return _upsert_daily_metrics(
        metrics_df, JobOutput.of(spark, "stream_regression_monitor", output_dir)
    )


def _read_scores_with_date(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    scores = read_stream(spark, path, TABLE_SCHEMAS[table_name]).filter(
        F.col("scored_at").isNotNull()
    )
    return scores.withColumn("score_date", utc_date("scored_at"))


def _upsert_daily_metrics(metrics_df: DataFrame, output: JobOutput) -> DataFrame:
    target = UpsertTable(
        output.spark, output.path("daily_metrics"), metrics_df.schema, DATE_MODEL_KEY
    )
    process_available_batches(metrics_df, output, target.upsert)
    return target.read()
