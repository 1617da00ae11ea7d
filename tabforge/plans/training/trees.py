"""Single decision trees for offer duration regression and AAA classification."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabforge.metrics.comparison import union_with_source, rank_features
from tabforge.models.base import PREDICTED_LABEL, PROBABILITY
from tabforge.models.tasks import Task
from tabforge.models.trees import DecisionTree, TreeClassifier, TreeRegressor
from tabforge.operators.splits import SPLIT_COL
from tabforge.plans.tasks import budget_task, duration_task
from tabforge.runtime import run_concurrently


def tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict offer duration on the training and test sets with a regression tree."""
    task, tree = _fit_duration_tree(spark, data_dir)
    return task.rows.select(
        task.key, SPLIT_COL, task.label, tree.score().alias("predicted_days")
    )


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each profile is an AAA game with a class-balanced decision tree."""
    task, tree = _fit_budget_tree(spark, data_dir)
    scored = tree.transform(task.rows)
    return scored.select(task.key, SPLIT_COL, task.label, PROBABILITY, PREDICTED_LABEL)


def tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split, training row count and mean target for every node of both trees."""

    def explain(task: Task, tree: DecisionTree) -> DataFrame:
        return tree.training_segments(spark).drop("rule")

    return _explain_trees(spark, data_dir, explain)


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tree's features by normalised impurity decrease."""

    def explain(task: Task, tree: DecisionTree) -> DataFrame:
        return rank_features(tree.importances(spark), len(task.features))

    return _explain_trees(spark, data_dir, explain)


def _fit_duration_tree(spark: SparkSession, data_dir: str) -> tuple[Task, DecisionTree]:
    task = duration_task(spark, data_dir)
    return task, TreeRegressor(task.features, task.label).fit(task.train)


def _fit_budget_tree(spark: SparkSession, data_dir: str) -> tuple[Task, DecisionTree]:
    task = budget_task(spark, data_dir)
    return task, TreeClassifier(task.features, task.label).fit(task.train)


def _explain_trees(
    spark: SparkSession,
    data_dir: str,
    explain: Callable[[Task, DecisionTree], DataFrame],
) -> DataFrame:
    regression, classification = run_concurrently(
        spark,
        lambda: explain(*_fit_duration_tree(spark, data_dir)),
        lambda: explain(*_fit_budget_tree(spark, data_dir)),
    )
    return union_with_source(
        "task", {"regression": regression, "classification": classification}
    )
