"""Neural networks for AAA classification and offer duration regression."""

from pyspark.sql import DataFrame, SparkSession

from tabforge.models.base import PREDICTED_LABEL, PROBABILITY
from tabforge.models.experiments import layout_sweep, learning_curve
from tabforge.models.networks import NetworkClassifier, NetworkRegressor
from tabforge.models.tasks import Task
from tabforge.plans.tasks import budget_task, duration_task
from tabforge.runtime import create_small_df
from tabforge.sources.outputs import JobOutput

HIDDEN_LAYER_SIZES = [(32,), (64,), (64, 32), (128, 64), (64, 32, 16)]


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test profile's AAA probability with a two-layer MLP."""
    task = budget_task(spark, data_dir).stored().standardised()
    network = NetworkClassifier(task.features, task.label, key=task.key).fit(task.train)
    return network.transform(task.test).select(
        task.key, task.label, PROBABILITY, PREDICTED_LABEL
    )


def mlp_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict offer duration on the test set with a three-layer MLP."""
    task = duration_task(spark, data_dir).stored().standardised()
    network = NetworkRegressor(task.features, task.label, key=task.key).fit(task.train)
    return task.test.select(
        task.key, task.label, network.score().alias("predicted_days")
    )


def training_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the classifier's loss and validation accuracy per epoch.

    Writes a ``summary`` with the epoch count and final loss, and the shapes of the ``layers``.
    """
    task = budget_task(spark, data_dir).stored().standardised()
    network = NetworkClassifier(task.features, task.label, key=task.key).fit(task.train)
    summary_rows = [(len(network.losses), network.losses[-1])]
    JobOutput.of(spark, "training_history", output_dir).csvs(
        summary=create_small_df(spark, summary_rows, "epochs int, final_loss double"),
        layers=network.layer_shapes(spark),
    )
    return network.history(spark).withColumnRenamed(
        "validation_score", "validation_accuracy"
    )


def mlp_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's accuracy by training set size, in 10% increments."""
    task = budget_task(spark, data_dir).stored().standardised()
    curve = learning_curve(
        task, {"mlp": make_classifier_without_validation(task, max_epochs=200)}
    )
    return curve.drop("model_name").withColumnRenamed("sample_no", "tenths")


def architecture_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's test accuracy across five hidden layer configurations."""
    task = budget_task(spark, data_dir).stored().standardised()
    return layout_sweep(
        task,
        make_classifier_without_validation(task, max_epochs=300),
        HIDDEN_LAYER_SIZES,
    )


def make_classifier_without_validation(
    task: Task, max_epochs: int
) -> NetworkClassifier:
    """Build a classifier with no validation split, for use in experiments.

    It trains on every row, in larger batches, until the loss plateaus.
    """
    return NetworkClassifier(
        task.features,
        task.label,
        key=task.key,
        validation=0,
        l2=0.0001,
        batch_size=200,
        max_epochs=max_epochs,
    )
