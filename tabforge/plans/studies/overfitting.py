"""Compare overfitting in a fully grown random forest and a size-limited one."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import flag
from tabforge.metrics.comparison import union_with_source
from tabforge.models.base import PREDICTED_LABEL, PROBABILITY
from tabforge.models.experiments import fit_ensembles
from tabforge.models.forest import Bagged, RandomForest
from tabforge.models.tasks import Task
from tabforge.operators.splits import SPLIT_COL, TEST, TRAIN
from tabforge.plans.tasks import PROFILE_FEATURES
from tabforge.runtime import run_concurrently
from tabforge.sources.outputs import JobOutput
from tabforge.sources.schemas import TABLE_SCHEMAS
from tabforge.sources.tables import open_input, table_path

FOREST_CONFIGS: Mapping[str, Mapping] = {
    "limited": {"max_depth": 10, "min_leaf": 2, "min_split": 5},
    "full": {"max_depth": None, "min_leaf": 1},
}
TREE_STATS_SCHEMA = {
    "n_leaves": "bigint",
    "max_depth": "int",
    "min_leaf_rows": "bigint",
    "min_split_rows": "bigint",
}


def forest_overfit_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report size and train, out-of-bag and test accuracy for limited and fully grown forests."""
    return run(spark, table_path(data_dir, "game_profiles"), output_dir)


def run(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a limited and a fully grown forest on game profiles and return one metrics row for each.

    Writes the metrics as ``comparison``, saves each forest under its name, and writes its
    ``<name>_predictions`` for the training and test sets.
    """
    output = JobOutput.of(spark, "forest_overfit_study", output_dir)
    with open_input(spark, input_path, TABLE_SCHEMAS["game_profiles"]) as profiles:
        task = Task.classification(
            profiles, "profile_id", PROFILE_FEATURES, "is_aaa"
        ).stored()
    learners = {
        name: RandomForest(task.features, task.label, key=task.key, **params)
        for name, params in FOREST_CONFIGS.items()
    }
    forests = fit_ensembles(task.train, learners)
    actions = [
        partial(_evaluate_forest, name, forest, task, output)
        for name, forest in forests.items()
    ]
    metrics_by_forest = dict(zip(forests, run_concurrently(spark, *actions)))
    return output.csv("comparison", union_with_source("forest", metrics_by_forest))


def _evaluate_forest(
    name: str, forest: Bagged, task: Task, output: JobOutput
) -> DataFrame:
    output.model(name, forest)
    is_training = F.col(SPLIT_COL) == TRAIN
    columns = [
        task.key,
        SPLIT_COL,
        task.label,
        PROBABILITY,
        PREDICTED_LABEL,
        "oob_label",
    ]
    scored = forest.out_of_bag(task.rows, is_training).select(columns)
    predictions = output.parquet(f"{name}_predictions", scored)
    predicted_labels = {
        "train_accuracy": F.when(is_training, F.col(PREDICTED_LABEL)),
        "oob_accuracy": F.when(is_training, F.col("oob_label")),
        "test_accuracy": F.when(F.col(SPLIT_COL) == TEST, F.col(PREDICTED_LABEL)),
    }
    metrics = task.sizes()
    metrics |= {
        key: F.lit(value).cast(TREE_STATS_SCHEMA[key])
        for key, value in forest.shape().items()
    }
    for key, predicted in predicted_labels.items():
        metrics[key] = F.avg(
            F.when(predicted.isNotNull(), flag(predicted == F.col(task.label)))
        )
    return predictions.agg(*[expr.alias(key) for key, expr in metrics.items()])
