"""Compare three linear rating models and a price category classifier on the test set."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.numeric import top_probability
from tabforge.metrics.classification import (
    classification_report,
    confusion_matrix,
    pair_counts,
    weighted_scores,
)
from tabforge.metrics.comparison import union_with_source, mark_best, rank_features
from tabforge.metrics.regression import regression_metrics
from tabforge.models.base import PREDICTED_LABEL
from tabforge.models.logistic import PROBABILITIES, MultinomialLogistic
from tabforge.operators.joins import attach_columns
from tabforge.operators.splits import TRAIN
from tabforge.plans import tasks
from tabforge.plans.tasks import PRICE_CATEGORIES, RATING_PREDICTIONS
from tabforge.runtime import checkpoint, run_concurrently
from tabforge.sources.outputs import JobOutput
from tabforge.sources.schemas import TABLE_SCHEMAS
from tabforge.sources.tables import open_input, table_path

METRICS = ["n_train", "n_test", "mse", "rmse", "mae", "r2", "accuracy", "f1", "is_best"]


def linear_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare OLS, ridge and lasso rating models and a logistic price category model."""
    return run(spark, table_path(data_dir, "game_ratings"), output_dir)


def run(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the four linear models on a game ratings table and return their test metrics.

    Writes the ``metrics``, both tasks' ``predictions`` joined on ``game_id``, the regressors'
    ``coefficients``, and the classifier's ``importances``, ``confusion_matrix`` and
    ``class_scores``.
    """
    output = JobOutput.of(spark, "linear_study", output_dir)
    with open_input(spark, input_path, TABLE_SCHEMAS["game_ratings"]) as games:
        (rating_preds, regression), (price_preds, classification) = run_concurrently(
            spark,
            lambda: _evaluate_rating_models(games, output),
            lambda: _evaluate_price_models(games, output),
        )
    metrics = union_with_source(
        "task", {"regression": regression, "classification": classification}
    )
    metrics = checkpoint(metrics.select("model_name", "task", *METRICS))
    predictions = attach_columns(
        rating_preds, price_preds, ["game_id"], ("rating", "category")
    )
    output.csvs(metrics=metrics, predictions=predictions)
    return metrics


def _evaluate_rating_models(
    games: DataFrame, output: JobOutput
) -> tuple[DataFrame, DataFrame]:
    task = tasks.rating_task(games).stored().standardised()
    models = tasks.fit_rating_models(task)
    output.csv("coefficients", tasks.rating_coefficients(output.spark, models))
    predictions = [
        models[name].score().alias(alias) for name, alias in RATING_PREDICTIONS.items()
    ]
    scored = task.test.select(
        task.key, F.col(task.label).alias("actual_rating"), *predictions
    )
    metrics = regression_metrics(scored, "actual_rating", RATING_PREDICTIONS)
    return scored, mark_best(metrics, "r2", list(models)).withColumns(task.sizes())


def _evaluate_price_models(
    games: DataFrame, output: JobOutput
) -> tuple[DataFrame, DataFrame]:
    task = tasks.price_task(games).stored().standardised()
    model = MultinomialLogistic(
        task.features, task.label, PRICE_CATEGORIES, class_sizes=task.counts[TRAIN]
    ).fit(task.train)
    importances = model.importances(output.spark, tasks.RATING_FEATURES)
    scored = checkpoint(
        model.transform(task.test).select(
            task.key,
            _code(task.label).alias("actual_code"),
            _code(PREDICTED_LABEL).alias("predicted_code"),
            F.col(task.label).alias("actual_category"),
            F.col(PREDICTED_LABEL).alias("predicted_category"),
            top_probability(PROBABILITIES).alias("top_probability"),
        )
    )
    # Coalesce the small confusion matrix to one partition so the reports need no further shuffle.
    label_cols = ("actual_category", "predicted_category")
    confusion_counts = checkpoint(pair_counts(scored, *label_cols)).coalesce(1)
    output.csvs(
        importances=rank_features(importances, top=10),
        confusion_matrix=confusion_matrix(confusion_counts, *label_cols, rows="n"),
        class_scores=classification_report(confusion_counts, *label_cols, rows="n"),
    )
    metrics = weighted_scores(confusion_counts, *label_cols, rows="n").withColumns(
        {
            "model_name": F.lit("logistic"),
            "f1": F.col("weighted_f1"),
            "is_best": F.lit(False),
            **task.sizes(),
        }
    )
    return scored, metrics


def _code(category_col: str) -> Column:
    return (F.array_position(F.lit(PRICE_CATEGORIES), F.col(category_col)) - 1).cast(
        "int"
    )
