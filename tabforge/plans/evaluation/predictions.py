"""Jobs that join, reshape and summarise the predictions in the score logs.

The logs contain duplicate rows. Per-example tables are deduplicated; histograms count every row.
"""

from pyspark.sql import DataFrame, SparkSession

from tabforge.functions import numeric
from tabforge.functions.columns import finite
from tabforge.metrics import comparison
from tabforge.operators import joins
from tabforge.operators.distributions import histogram, with_softmax
from tabforge.operators.relational import drop_missing
from tabforge.plans.tasks import ENSEMBLE_PREFIXES, RATING_PREDICTIONS
from tabforge.runtime import checkpoint
from tabforge.sources.outputs import JobOutput
from tabforge.sources.tables import read_table

SCORE_KEY = ["run_id", "game_id"]


def align_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's predictions for games whose source row has no missing values."""
    complete_games = drop_missing(read_table(spark, data_dir, "game_ratings"))
    scores = _read_finite_ratings(
        spark, data_dir, ["actual_rating", "predicted_linear"]
    )
    return joins.align_rows(scores, complete_games, ["game_id"])


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the rating and price category predictions on run and game."""
    ratings = _read_finite_ratings(
        spark, data_dir, ["actual_rating", *RATING_PREDICTIONS.values()]
    )
    categories = read_table(spark, data_dir, "category_scores").select(
        *SCORE_KEY, "actual_code", "predicted_code"
    )
    return joins.attach_columns(
        ratings.dropDuplicates(SCORE_KEY),
        categories.dropDuplicates(SCORE_KEY),
        SCORE_KEY,
        ("rating", "category"),
    )


def prediction_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the ensemble predictions to one row per example and write them as ``predictions``."""
    output = JobOutput.of(spark, "prediction_table", output_dir)
    scores = read_table(spark, data_dir, "binary_scores")
    key_columns = ["run_id", "example_id"]
    predictions = comparison.prediction_table(
        scores, key_columns, "true_label", ENSEMBLE_PREFIXES
    )
    return output.csv("predictions", predictions)


def class_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class 1, true-class and maximum probabilities per run and game."""
    probabilities = read_table(spark, data_dir, "category_scores").select(
        *SCORE_KEY,
        numeric.class_probability("probabilities", 1).alias("p_class_1"),
        numeric.class_probability("probabilities", "actual_code").alias("p_actual"),
        numeric.top_probability("probabilities").alias("p_max"),
    )
    return probabilities.dropDuplicates(SCORE_KEY)


def softmax_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply softmax to the linear model's predictions within each run."""
    scores = _read_finite_ratings(spark, data_dir, ["predicted_linear"]).dropDuplicates(
        SCORE_KEY
    )
    shares = with_softmax(
        checkpoint(scores), "predicted_linear", "softmax_share", by=["run_id"]
    )
    return shares.drop("predicted_linear")


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the true-class probability per run and class."""
    probability = numeric.class_probability("probabilities", "actual_code")
    scores = read_table(spark, data_dir, "category_scores")
    return histogram(scores, probability, by=["run_id", "actual_code"])


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the linear model's residuals per run."""
    residual = numeric.residual("actual_rating", "predicted_linear")
    return histogram(
        read_table(spark, data_dir, "rating_scores"), residual, by=["run_id"]
    )


def _read_finite_ratings(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    scores = read_table(spark, data_dir, "rating_scores")
    return scores.select(*SCORE_KEY, *[finite(name).alias(name) for name in columns])
