"""Imbalance strategies for the big-budget class: class weights, threshold tuning, oversampling."""

from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import col, cols, flag, explode_records
from tabforge.functions.numeric import predicted_label
from tabforge.metrics.classification import binary_outcomes, share
from tabforge.metrics.comparison import union_with_source
from tabforge.metrics.roc import roc_auc
from tabforge.models.base import PREDICTED_LABEL, PROBABILITY
from tabforge.models.oversampling import IS_SYNTHETIC_COL, oversample
from tabforge.models.tasks import Task
from tabforge.models.trees import DecisionTree, TreeClassifier
from tabforge.operators.profiling import class_balance
from tabforge.operators.splits import TRAIN
from tabforge.plans.catalogue import KEY, TREE_FEATURES, build_tree_table
from tabforge.runtime import checkpoint, run_concurrently, temporary_table
from tabforge.sources.outputs import JobOutput
from tabforge.sources.schemas import CATALOGUE_SCHEMA
from tabforge.sources.tables import open_input, table_path

STRATEGY_COL = "remedy"
IMBALANCE_STRATEGIES = ["none", "weights", "threshold", "smote"]


def imbalance_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a decision tree on the minority big-budget class under each imbalance strategy."""
    return run(spark, table_path(data_dir, "giveaways"), output_dir)


def run(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Compare class imbalance strategies on a catalogue and return test metrics for class 1.

    ``none`` is an unweighted tree, ``weights`` uses balanced class weights, ``threshold`` tunes
    the unweighted tree's decision threshold on the training set, and ``smote`` adds synthetic rows.
    Writes the ``comparison``, all test ``predictions``, the ``oversampled`` training table, the
    ``class_balance`` before and after, and a ``summary`` naming the strategy with the highest F1.
    """
    output = JobOutput.of(spark, "imbalance_study", output_dir)
    with (
        open_input(spark, input_path, CATALOGUE_SCHEMA) as listings,
        temporary_table(build_tree_table(listings)) as feature_df,
    ):
        task = Task.classification(feature_df, KEY, TREE_FEATURES, "is_aaa").stored()
    unweighted_clf = TreeClassifier(task.features, task.label, balanced=False)
    weighted_clf = TreeClassifier(
        task.features, task.label, class_sizes=task.counts[TRAIN]
    )

    def fit_oversampled() -> tuple[DecisionTree, int]:
        oversampled_df = oversample(task.train, task.key, task.features, task.label)
        train_df = output.parquet("oversampled", oversampled_df)
        stages = {
            "before": train_df.filter(~F.col(IS_SYNTHETIC_COL)),
            "after": train_df,
        }
        balances = {
            name: class_balance(stage_df, task.label)
            for name, stage_df in stages.items()
        }
        tree, n_rows, _ = run_concurrently(
            spark,
            lambda: unweighted_clf.fit(train_df),
            train_df.count,
            lambda: output.csv(
                "class_balance", union_with_source("stage", balances).drop("subset")
            ),
        )
        return tree, n_rows

    unweighted_tree, weighted_tree, (smote_tree, n_oversampled) = run_concurrently(
        spark,
        lambda: unweighted_clf.fit(task.train),
        lambda: weighted_clf.fit(task.train),
        fit_oversampled,
    )
    threshold = tune_threshold(unweighted_tree, task.train, task.label)
    trees = dict(
        zip(
            IMBALANCE_STRATEGIES,
            [unweighted_tree, weighted_tree, unweighted_tree, smote_tree],
        )
    )
    predictions = checkpoint(_predictions(task, trees, threshold))
    n_train = F.when(F.col(STRATEGY_COL) == "smote", n_oversampled).otherwise(
        task.sizes()["n_train"]
    )
    comparison, _ = run_concurrently(
        spark,
        lambda: output.csv(
            "comparison", _compute_metrics(predictions, task.label, n_train)
        ),
        lambda: output.csv("predictions", predictions),
    )
    f1_scores = dict(comparison.select(STRATEGY_COL, "f1").collect())
    output.json(
        "summary",
        {
            "best_remedy": max(IMBALANCE_STRATEGIES, key=f1_scores.get),
            "threshold": threshold,
        },
    )
    return comparison


def tune_threshold(tree: DecisionTree, df: DataFrame, label: str) -> float:
    """Return the inclusive leaf probability threshold whose ROC point is closest to (0, 1).

    Distances are compared exactly, and ties are broken by the highest probability.
    """
    class_counts = [F.count_if(col(label) == value) for value in (0, 1)]
    leaf_counts = (
        tree.transform(df).groupBy(PROBABILITY).agg(*class_counts).dropna().collect()
    )
    thresholds, negatives, positives = zip(*sorted(leaf_counts, reverse=True))
    total_negatives = sum(negatives) or 1
    total_positives = sum(positives) or 1
    squared_distances = [
        Fraction(fp, total_negatives) ** 2 + (1 - Fraction(tp, total_positives)) ** 2
        for fp, tp in zip(accumulate(negatives), accumulate(positives))
    ]
    return thresholds[squared_distances.index(min(squared_distances))]


def _predictions(
    task: Task, trees: Mapping[str, DecisionTree], threshold: float
) -> DataFrame:
    strategy_scores = explode_records(
        {STRATEGY_COL: F.lit(name), PROBABILITY: t.score()} for name, t in trees.items()
    )
    tuned_label = F.when(
        F.col(STRATEGY_COL) == "threshold", flag(F.col(PROBABILITY) >= threshold)
    )
    scored = task.test.select(task.key, task.label, strategy_scores)
    return scored.withColumn(
        PREDICTED_LABEL, tuned_label.otherwise(predicted_label(PROBABILITY))
    )


def _compute_metrics(predictions: DataFrame, label: str, n_train: Column) -> DataFrame:
    tp, fp, fn, tn = cols(["tp", "fp", "fn", "tn"])
    auc_df = roc_auc(predictions, label, PROBABILITY, [STRATEGY_COL]).select(
        STRATEGY_COL, "roc_auc"
    )
    confusion_counts = binary_outcomes(
        predictions, label, PREDICTED_LABEL, [STRATEGY_COL]
    )
    return confusion_counts.join(auc_df, STRATEGY_COL).select(
        STRATEGY_COL,
        n_train.alias("n_train"),
        *[tp, fp, fn, tn],
        share(tp, tp + fp).alias("precision"),
        share(tp, tp + fn).alias("recall"),
        share(2 * tp, 2 * tp + fp + fn).alias("f1"),
        "roc_auc",
    )
