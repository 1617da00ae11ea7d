"""CSV export jobs. Each overwrites its previous output and returns the data read back from it."""

from pyspark.sql import DataFrame, SparkSession

from tabforge.sources.outputs import JobOutput
from tabforge.sources.schemas import CATALOGUE_HEADER
from tabforge.sources.tables import read_table


def write_catalogue_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue losslessly with its standard header."""
    output = JobOutput.of(spark, "write_catalogue_csv", output_dir)
    export_df = read_table(spark, data_dir, "giveaways").withColumnsRenamed(
        CATALOGUE_HEADER
    )
    return output.csv("catalogue", export_df).toDF(*CATALOGUE_HEADER)


def write_rounded_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export rating predictions rounded to four decimals, with missing values as empty fields."""
    output = JobOutput.of(spark, "write_rounded_csv", output_dir)
    scores = read_table(spark, data_dir, "rating_scores").drop("scored_at")
    return output.csv("rating_predictions", scores, decimals=4)
