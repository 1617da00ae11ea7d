"""Fit duration regression and AAA classification trees directly from the raw catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tabforge.metrics.classification import (
    classification_report,
    confusion_matrix,
    pair_counts,
    weighted_scores,
)
from tabforge.metrics.comparison import union_with_source, rank_features
from tabforge.metrics.regression import regression_metrics
from tabforge.metrics.roc import roc_analysis
from tabforge.models.base import PREDICTED_LABEL, PREDICTION, PROBABILITY
from tabforge.models.tasks import Task
from tabforge.models.trees import DecisionTree, TreeClassifier, TreeRegressor
from tabforge.operators.profiling import describe_numeric
from tabforge.operators.splits import TRAIN
from tabforge.plans.catalogue import KEY, TREE_FEATURES, build_tree_table
from tabforge.runtime import (
    checkpoint,
    run_concurrently,
    scalar_column,
    temporary_table,
)
from tabforge.sources.outputs import JobOutput
from tabforge.sources.schemas import CATALOGUE_SCHEMA
from tabforge.sources.tables import open_input, table_path

METRICS = [
    "n_train",
    "n_test",
    "mse",
    "mae",
    "r2",
    "accuracy",
    "roc_auc",
    "best_threshold",
]


def tree_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate decision trees that predict listing duration and classify AAA games."""
    return run(spark, table_path(data_dir, "giveaways"), output_dir)


def run(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both trees on a catalogue and return one row of test metrics per task.

    Writes the ``metrics`` and each task's ``predictions``, ``rules`` and ``importances``, plus
    ``duration_statistics``, ``class_balance``, ``confusion_matrix``, ``class_scores`` and
    ``roc_points``.
    """
    output = JobOutput.of(spark, "tree_study", output_dir)
    with (
        open_input(spark, input_path, CATALOGUE_SCHEMA) as listings,
        temporary_table(build_tree_table(listings)) as features_df,
    ):
        regression, classification = run_concurrently(
            spark,
            lambda: _evaluate_duration_tree(features_df, output),
            lambda: _evaluate_budget_tree(features_df, output),
        )
    metrics = union_with_source(
        "task", {"regression": regression, "classification": classification}
    )
    return output.csv("metrics", metrics.select("task", *METRICS))


def _evaluate_duration_tree(features_df: DataFrame, output: JobOutput) -> DataFrame:
    task = Task.regression(features_df, KEY, TREE_FEATURES, "duration_days").stored()
    tree = TreeRegressor(task.features, task.label).fit(task.train)
    scored = tree.transform(task.test).select(KEY, task.label, PREDICTION)
    output.csvs(
        regression_predictions=scored,
        duration_statistics=describe_numeric(task.rows, [task.label]),
        **_explain_tree("regression", task, tree),
    )
    return regression_metrics(scored, task.label, {"tree": PREDICTION}).withColumns(
        task.sizes()
    )


def _evaluate_budget_tree(features_df: DataFrame, output: JobOutput) -> DataFrame:
    task = Task.classification(features_df, KEY, TREE_FEATURES, "is_aaa").stored()
    label = task.label
    tree = TreeClassifier(task.features, label, class_sizes=task.counts[TRAIN]).fit(
        task.train
    )
    scored = tree.transform(task.test).select(KEY, label, PROBABILITY, PREDICTED_LABEL)
    roc, confusion_counts = run_concurrently(
        output.spark,
        lambda: roc_analysis(scored, label, PROBABILITY),
        # At most four rows: coalesce to one partition so the reports need no further shuffle.
        lambda: checkpoint(pair_counts(scored, label, PREDICTED_LABEL)).coalesce(1),
    )
    auc, threshold, _ = run_concurrently(
        output.spark,
        lambda: scalar_column(roc.area, "roc_auc"),
        lambda: scalar_column(roc.best, "threshold"),
        lambda: output.csvs(
            roc_points=roc.curve,
            class_balance=task.class_balance(),
            classification_predictions=scored,
            confusion_matrix=confusion_matrix(
                confusion_counts, label, PREDICTED_LABEL, rows="n"
            ),
            class_scores=classification_report(
                confusion_counts, label, PREDICTED_LABEL, rows="n"
            ),
            **_explain_tree("classification", task, tree),
        ),
    )
    metrics = weighted_scores(confusion_counts, label, PREDICTED_LABEL, rows="n")
    return metrics.withColumns(
        {"roc_auc": auc, "best_threshold": threshold, **task.sizes()}
    )


def _explain_tree(name: str, task: Task, tree: DecisionTree) -> dict[str, DataFrame]:
    spark = task.rows.sparkSession
    return {
        f"{name}_rules": tree.training_segments(spark),
        f"{name}_importances": rank_features(
            tree.importances(spark), len(task.features)
        ),
    }
