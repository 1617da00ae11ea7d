"""Model evaluation metrics for each logged run. Input rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.metrics import classification, comparison, regression, roc
from tabforge.plans.tasks import ENSEMBLE_PREFIXES, RATING_PREDICTIONS
from tabforge.sources.outputs import JobOutput
from tabforge.sources.tables import read_table

RUN_KEY = ["run_id"]
RUN_MODEL_KEY = ["run_id", "model_name"]


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and R-squared for each run's three rating models."""
    scores = read_table(spark, data_dir, "rating_scores")
    metrics = regression.regression_metrics(
        scores, "actual_rating", RATING_PREDICTIONS, RUN_KEY
    )
    return metrics.drop("mean_residual")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price category confusion matrix per run, including zero counts."""
    scores = _read_valid_category_scores(spark, data_dir)
    return classification.confusion_matrix(
        scores, "actual_code", "predicted_code", RUN_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per run and price category, plus averages and accuracy."""
    scores = _read_valid_category_scores(spark, data_dir)
    return classification.classification_report(
        scores, "actual_code", "predicted_code", RUN_KEY
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per binary classifier."""
    scores = _read_valid_binary_scores(spark, data_dir)
    return classification.weighted_scores(
        scores, "true_label", "predicted_label", RUN_MODEL_KEY
    )


def class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class recall for each binary classifier to show the effect of class imbalance."""
    scores = _read_valid_binary_scores(spark, data_dir)
    return classification.class_recall(
        scores, "true_label", "predicted_label", RUN_MODEL_KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each binary classifier."""
    scores = read_table(spark, data_dir, "binary_scores")
    return roc.roc_curve(scores, "true_label", "probability", RUN_MODEL_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each binary classifier."""
    scores = read_table(spark, data_dir, "binary_scores")
    return roc.roc_auc(scores, "true_label", "probability", RUN_MODEL_KEY)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model type across all runs, to within 0.001."""
    scores = read_table(spark, data_dir, "binary_scores")
    return roc.roc_auc_approx(scores, "true_label", "probability", ["model_name"])


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold whose ROC point is closest to (0, 1) for each binary classifier."""
    scores = read_table(spark, data_dir, "binary_scores")
    return roc.best_threshold(scores, "true_label", "probability", RUN_MODEL_KEY)


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine each run's regressor and price classifier metrics and write them as ``metrics``."""
    output = JobOutput.of(spark, "compare_models", output_dir)
    return output.csv("metrics", _compute_all_metrics(spark, data_dir))


def compare_models_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the :func:`compare_models` table to one row per applicable metric, for plotting."""
    metrics = _compute_all_metrics(spark, data_dir)
    return comparison.metrics_to_long(
        metrics, RUN_MODEL_KEY, ["mse", "r2", "accuracy", "f1"]
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most accurate binary classifier per run, with its accuracy grade."""
    scores = _read_valid_binary_scores(spark, data_dir)
    accuracies = classification.accuracy(
        scores, "true_label", "predicted_label", RUN_MODEL_KEY
    )
    best_models = comparison.best_model(
        accuracies, "accuracy", list(ENSEMBLE_PREFIXES), RUN_KEY
    )
    return best_models.withColumn("grade", comparison.accuracy_grade())


def _compute_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    regressor_metrics = regression_metrics(spark, data_dir)
    classifier_metrics = classification.weighted_scores(
        _read_valid_category_scores(spark, data_dir),
        "actual_code",
        "predicted_code",
        RUN_KEY,
    ).withColumns({"model_name": F.lit("logistic"), "f1": F.col("weighted_f1")})
    all_metrics = comparison.union_with_source(
        "task", {"regression": regressor_metrics, "classification": classifier_metrics}
    )
    return all_metrics.select(
        *RUN_MODEL_KEY, "task", "n", "mse", "r2", "accuracy", "f1"
    )


def _read_valid_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read category scores, excluding unknown categories (logged as negative codes)."""
    scores = read_table(spark, data_dir, "category_scores")
    return scores.filter((F.col("actual_code") >= 0) & (F.col("predicted_code") >= 0))


def _read_valid_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "binary_scores")
    return scores.filter(
        F.col("true_label").isin(0, 1) & F.col("predicted_label").isin(0, 1)
    )
