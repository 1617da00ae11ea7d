"""Impute, scale and encode the raw catalogue to produce training-ready datasets."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.encoding import OneHotEncoder, RareLevelGrouper
from tabforge.operators.imputation import ConstantImputer, MedianImputer, ModeImputer
from tabforge.operators.profiling import class_balance, aggregate_per_column
from tabforge.operators.relational import project_columns
from tabforge.operators.scaling import MinMaxScaler
from tabforge.operators.splits import TEST, TRAIN, holdouts
from tabforge.plans import catalogue
from tabforge.plans.catalogue import KEY, SCALED_KEY
from tabforge.runtime import checkpoint, run_concurrently, temporary_table
from tabforge.sources.outputs import JobOutput
from tabforge.sources.schemas import CATALOGUE_SCHEMA
from tabforge.sources.tables import open_input, table_path
from tabforge.stages import fit_all

LABEL = "is_popular_genre"
SCALED_COLUMNS = [SCALED_KEY, *catalogue.NUMERIC_FEATURES, *catalogue.GENRE_FLAGS]
# Maps each task to its split column and target column.
TASKS = {
    "classification": ("clf_split", LABEL),
    "regression": ("reg_split", "duration"),
}


class _OutputSpec(NamedTuple):
    rows: Column
    columns: list[str]


def prepare_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the catalogue for a popularity classifier and a duration regressor."""
    return run(spark, table_path(data_dir, "giveaways"), output_dir)


def run(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess a catalogue and return one row per listing.

    Derives features, imputes, scales, groups rare genres and assigns train/test splits. Writes
    the full ``prepared`` table with one-hot encoded genre groups, a training and a test file per
    task, and the ``missing_values``, ``table_sizes`` and ``class_counts`` reports.
    """
    output = JobOutput.of(spark, "prepare_dataset", output_dir)
    with (
        open_input(spark, input_path, CATALOGUE_SCHEMA) as listings,
        temporary_table(_derive_features(listings)) as features_df,
    ):
        pipeline, (stratified, random) = run_concurrently(
            spark,
            lambda: _fit_pipeline(features_df),
            lambda: holdouts(features_df, KEY, LABEL, n_classes=2),
        )
        splits = {"clf_split": stratified.part, "reg_split": random.part}
        imputer = ConstantImputer(
            {**pipeline.stages[0].values, **pipeline.stages[1].values}
        )
        null_counts = aggregate_per_column(
            features_df, features_df.columns, imputer.null_counts
        )
        prepared, _ = run_concurrently(
            spark,
            lambda: checkpoint(
                pipeline.transform(features_df).drop("genre").withColumns(splits)
            ),
            lambda: output.csv("missing_values", null_counts),
        )

    counts = checkpoint(prepared.groupBy("genre_group", LABEL, *splits).count())
    encoded = OneHotEncoder("genre_group").fit(counts).transform(prepared)
    specs = _build_output_specs(encoded.columns)
    output.csvs(
        **{
            name: project_columns(encoded.filter(spec.rows), spec.columns)
            for name, spec in specs.items()
        },
        table_sizes=_compute_output_sizes(counts, specs),
        class_counts=class_balance(counts, LABEL, "clf_split", rows=F.col("count")),
    )
    return prepared


def _fit_pipeline(features_df: DataFrame) -> PipelineModel:
    """Fit the preprocessing stages.

    Imputation changes neither the value ranges nor the most frequent genres, so the stages can be
    fitted independently.
    """
    stages = [
        MedianImputer(catalogue.NUMERIC_FEATURES),
        ModeImputer(["game"]),
        MinMaxScaler(SCALED_COLUMNS),
        RareLevelGrouper("genre", "genre_group"),
    ]
    median_imputer, title_imputer, scaler, grouper = fit_all(features_df, stages)
    top_genres = grouper.kept or [catalogue.UNKNOWN_GENRE]
    text_imputer = ConstantImputer({**title_imputer.values, "genre": top_genres[0]})
    return PipelineModel(
        [median_imputer, text_imputer, scaler, replace(grouper, kept=top_genres)]
    )


def _derive_features(listings: DataFrame) -> DataFrame:
    features_df = catalogue.with_numeric_features(listings).withColumns(
        {SCALED_KEY: F.col(KEY), **catalogue.genre_flags()}
    )
    return features_df.select(
        KEY, "game", "genre", *SCALED_COLUMNS, catalogue.is_popular_genre()
    )


def _build_output_specs(columns: list[str]) -> dict[str, _OutputSpec]:
    """Return the row filter and columns for each output file.

    A task's files exclude the title and the other task's target.
    """
    excluded_cols = {
        "game",
        *[name for task_cols in TASKS.values() for name in task_cols],
    }
    features = [name for name in columns if name not in excluded_cols]
    split_specs = {
        f"{split}_{task}": _OutputSpec(F.col(split_col) == split, [*features, target])
        for task, (split_col, target) in TASKS.items()
        for split in (TRAIN, TEST)
    }
    return {"prepared": _OutputSpec(F.lit(True), columns), **split_specs}


def _compute_output_sizes(
    counts: DataFrame, specs: dict[str, _OutputSpec]
) -> DataFrame:
    sizes = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.zeroifnull(F.sum(F.when(row_filter, F.col("count")))).alias("n_rows"),
            F.lit(len(columns)).alias("n_columns"),
        )
        for name, (row_filter, columns) in specs.items()
    ]
    return counts.agg(F.array(*sizes).alias("sizes")).select(F.inline("sizes"))
