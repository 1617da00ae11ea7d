"""Catalogue preparation and training jobs that communicate only through CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tabforge.models.logistic import BinaryLogistic
from tabforge.models.tasks import Task
from tabforge.operators.imputation import MedianImputer
from tabforge.operators.splits import TRAIN
from tabforge.plans import catalogue
from tabforge.plans.catalogue import KEY
from tabforge.sources.outputs import JobOutput, is_finished, read_json
from tabforge.sources.schemas import CATALOGUE_SCHEMA, UnusableInput
from tabforge.sources.tables import input_fingerprint, open_input, table_path

log = logging.getLogger(__name__)

# The label is derived from the duration, so exclude the duration to avoid target leakage.
MEASURES = [name for name in catalogue.NUMERIC_FEATURES if name != "duration"]
FEATURES = [KEY, *MEASURES, *catalogue.GENRE_FLAGS]
PREPARED_FILES = "prepared.csv"
# Source metadata is stored inside the prepared output so that both are overwritten together.
ORIGIN_PATH = f"{PREPARED_FILES}/_origin"
PREPARED_SCHEMA = {
    KEY: "bigint",
    **dict.fromkeys(MEASURES, "double"),
    **dict.fromkeys(catalogue.GENRE_FLAGS, "int"),
    "label": "int",
}


def prepare_then_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the catalogue as CSV, then train and score the baseline using only those files."""
    return run(spark, table_path(data_dir, "giveaways"), output_dir)


def run(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare and train, reusing completed ``prepared`` output from the same input.

    Preparation reruns if the input path or fingerprint has changed. If the input has since been
    deleted, the existing output is reused.
    """
    output = JobOutput.of(spark, "prepare_then_train", output_dir)
    origin = read_json(spark, output.path(f"{ORIGIN_PATH}.json")) or {}
    is_same_path = origin.get("path") == input_path
    if is_same_path and input_fingerprint(spark, input_path) in (
        origin["version"],
        None,
    ):
        log.info("Resuming from %s", output.path(PREPARED_FILES))
    else:
        prepare(spark, input_path, output.folder)
    return train(spark, output.path(PREPARED_FILES), output.folder)


def prepare(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write a catalogue's filled features and label as ``prepared.csv``."""
    output = JobOutput(spark, output_dir)
    origin = {"path": input_path, "version": input_fingerprint(spark, input_path)}
    with open_input(spark, input_path, CATALOGUE_SCHEMA) as listings:
        feature_df = catalogue.with_features(listings).withColumns(
            catalogue.genre_flags()
        )
        labelled = feature_df.select(
            *FEATURES, catalogue.is_popular_genre().alias("label")
        )
        prepared = output.csv(
            "prepared", MedianImputer(MEASURES).fit(labelled).transform(labelled)
        )
    output.json(ORIGIN_PATH, origin)
    return prepared


def train(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Fit logistic regression on a ``prepared.csv``, and write the held-out ``predictions``."""
    if not is_finished(spark, input_path):
        raise UnusableInput(f"{input_path} is absent or was not written to the end")
    with open_input(spark, input_path, PREPARED_SCHEMA) as prepared:
        task = (
            Task.classification(prepared, KEY, FEATURES, "label")
            .stored()
            .standardised()
        )
    estimator = BinaryLogistic(
        task.features, task.label, class_sizes=task.counts[TRAIN]
    )
    probability = estimator.fit(task.train).score().alias("probability")
    predictions = task.test.select(KEY, task.label, probability)
    return JobOutput(spark, output_dir).csv("predictions", predictions)
