"""Streaming jobs that consume the change feed of new and updated listings.

Each job takes the path of the catalogue used as its initial snapshot or training data, the path
of the change feed, and an output directory.
"""

from collections.abc import Callable

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.models.base import PREDICTED_LABEL, PROBABILITY
from tabforge.models.boosting import AdaBoost
from tabforge.operators.encoding import RareLevelGrouper
from tabforge.operators.imputation import MedianImputer, ModeImputer
from tabforge.operators.relational import is_complete
from tabforge.operators.scaling import MinMaxScaler
from tabforge.plans import catalogue
from tabforge.plans.catalogue import KEY, NUMERIC_FEATURES, POPULARITY_FEATURES
from tabforge.runtime import temporary_table
from tabforge.sources.outputs import JobOutput, is_finished
from tabforge.sources.schemas import CATALOGUE_SCHEMA, TABLE_SCHEMAS
from tabforge.sources.tables import open_input, table_path
from tabforge.stages import fit_all, load_model
from tabforge.streaming.files import process_available_batches, read_stream
from tabforge.streaming.sinks import InsertOnceTable, UpsertTable

FEED_SCHEMA = TABLE_SCHEMAS["giveaway_feed"]


def stream_catalogue_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the catalogue with the latest change to each listing applied."""
    return upsert_catalogue(spark, *_input_paths(data_dir), output_dir)


def stream_prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and scale incoming listings and group rare genres, using catalogue statistics."""
    return prepare_features(spark, *_input_paths(data_dir), output_dir)


def stream_score_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each incoming listing's popular-genre probability with a catalogue-trained model."""
    return score_listings(spark, *_input_paths(data_dir), output_dir)


def upsert_catalogue(
    spark: SparkSession,
    catalogue_path: str,
    feed_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the change feed into the ``catalogue`` table and return the result.

    Keeps the change with the latest ``changed_at`` regardless of arrival order, breaking ties by
    highest ``change_id``. Changes with a null key or ``changed_at`` are written to ``quarantine``.
    """
    output = JobOutput.of(spark, "stream_catalogue_upsert", output_dir)
    feed = read_stream(spark, feed_path, FEED_SCHEMA)
    target = UpsertTable(
        spark,
        output.path("catalogue"),
        feed.schema,
        [KEY],
        order=["changed_at", "change_id"],
    )
    quarantine = InsertOnceTable(
        spark, output.path("quarantine.parquet"), feed.schema, "change_id"
    )
    if not target.is_seeded():
        with open_input(spark, catalogue_path, CATALOGUE_SCHEMA) as listings:
            target.seed(listings)
    is_valid = is_complete(feed, [KEY, "changed_at"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.insert(
            quarantine.unseen(batch_df.filter(~is_valid), batch_id), batch_id
        )
        target.upsert(batch_df.filter(is_valid), batch_id)

    process_available_batches(feed, output, write_batch)
    return target.read().select(*CATALOGUE_SCHEMA, "change_id")


def prepare_features(
    spark: SparkSession,
    catalogue_path: str,
    feed_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Append preprocessed features for new changes to ``listings`` and return the full table.

    The first run saves the catalogue's statistics as ``fitted.model``; later runs reuse them.
    """

    def fit() -> Transformer:
        # Imputation affects neither the value ranges nor the most frequent genres, so the stages
        # can be fitted concurrently.
        stages = [
            MedianImputer(NUMERIC_FEATURES),
            ModeImputer(["genre"]),
            MinMaxScaler(NUMERIC_FEATURES),
            RareLevelGrouper("genre", "genre_group"),
        ]
        with open_input(spark, catalogue_path, CATALOGUE_SCHEMA) as listings:
            return PipelineModel(
                fit_all(catalogue.with_numeric_features(listings), stages)
            )

    def transform(model: Transformer, changes: DataFrame) -> DataFrame:
        features_df = model.transform(catalogue.with_numeric_features(changes))
        return features_df.select("change_id", KEY, *NUMERIC_FEATURES, "genre_group")

    output = JobOutput.of(spark, "stream_prepare_features", output_dir)
    return _apply_to_feed(feed_path, output, fit, transform)


def score_listings(
    spark: SparkSession,
    catalogue_path: str,
    feed_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score new changes, append them to ``listings`` and return the full table.

    The first run saves 200 boosted decision stumps as ``fitted.model``; later runs reuse them.
    """

    def fit() -> Transformer:
        booster = AdaBoost(POPULARITY_FEATURES, "is_popular", n_trees=200, max_depth=1)
        with (
            open_input(spark, catalogue_path, CATALOGUE_SCHEMA) as listings,
            temporary_table(catalogue.build_popularity_table(listings)) as train_df,
        ):
            imputer = catalogue.fit_popularity_imputer(train_df, POPULARITY_FEATURES)
            return PipelineModel([imputer, booster.fit(imputer.transform(train_df))])

    def transform(model: Transformer, changes: DataFrame) -> DataFrame:
        # The serial number is imputed as a feature, so keep its original value for the output.
        features_df = catalogue.with_features(changes).withColumn(
            "_listing", F.col(KEY)
        )
        return model.transform(features_df).select(
            "change_id",
            F.col("_listing").alias(KEY),
            catalogue.is_popular(),
            PROBABILITY,
            PREDICTED_LABEL,
        )

    output = JobOutput.of(spark, "stream_score_listings", output_dir)
    return _apply_to_feed(feed_path, output, fit, transform)


def _apply_to_feed(
    feed_path: str,
    output: JobOutput,
    fit: Callable[[], Transformer],
    transform: Callable[[Transformer, DataFrame], DataFrame],
) -> DataFrame:
    spark = output.spark
    model_path = output.path("fitted.model")
    if not is_finished(spark, model_path):
        output.model("fitted", fit())
    model = load_model(spark, model_path)
    feed = read_stream(spark, feed_path, FEED_SCHEMA)
    schema = transform(model, feed).schema
    target = InsertOnceTable(
        spark, output.path("listings.parquet"), schema, "change_id"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.insert(transform(model, target.unseen(batch_df, batch_id)), batch_id)

    process_available_batches(feed, output, write_batch)
    return target.read()


def _input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "giveaways"), table_path(data_dir, "giveaway_feed")
