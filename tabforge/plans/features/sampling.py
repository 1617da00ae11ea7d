"""Reproducible splits and samples of the rated games."""

from pyspark.sql import DataFrame, SparkSession

from tabforge.operators import splits
from tabforge.operators.relational import drop_missing
from tabforge.operators.splits import SPLIT_COL
from tabforge.sources.outputs import JobOutput
from tabforge.sources.tables import read_table


def split_random(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the games 70/30 with exact sizes and write ``games`` partitioned by split."""
    output = JobOutput.of(spark, "split_random", output_dir)
    games = splits.split_random(read_table(spark, data_dir, "game_ratings"), "game_id")
    return output.parquet("games", games, partition_by=SPLIT_COL).select(
        "game_id", SPLIT_COL
    )


def split_stratified(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split priced games 70/30, stratified by category, and write ``games`` partitioned by split."""
    output = JobOutput.of(spark, "split_stratified", output_dir)
    priced_games = drop_missing(
        read_table(spark, data_dir, "game_ratings"), ["price_category"]
    )
    games = splits.split_stratified(priced_games, "game_id", "price_category")
    output_df = output.parquet("games", games, partition_by=SPLIT_COL)
    return output_df.select("game_id", "price_category", SPLIT_COL)


def nested_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each training game, return the smallest of ten nested samples that contains it."""
    games = read_table(spark, data_dir, "game_ratings").select("game_id")
    train_df = splits.train_rows(splits.split_random(games, "game_id"))
    return splits.with_nested_samples(train_df, "game_id", "first_sample").drop(
        SPLIT_COL
    )
