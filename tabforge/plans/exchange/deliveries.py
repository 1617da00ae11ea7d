"""Jobs that ingest catalogue exports delivered by partners as raw CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.joins import join_lookup
from tabforge.operators.quantiles import grouped_medians
from tabforge.plans import catalogue
from tabforge.runtime import checkpoint, run_concurrently, temporary_table
from tabforge.sources import deliveries
from tabforge.sources.deliveries import FILE_KEY
from tabforge.sources.outputs import JobOutput
from tabforge.sources.schemas import CATALOGUE_SCHEMA, TABLE_SCHEMAS
from tabforge.sources.tables import open_input, read_table, table_path

ZERO_IF_MISSING = [
    "start_year",
    "start_month",
    "start_weekday",
    "name_length",
    "has_digit",
]


def read_catalogue_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each delivery's first file with a matching catalogue header, line by line.

    Writes valid records to ``listings``, invalid raw lines to ``quarantine``, and deliveries
    with no matching file to ``unusable_deliveries``. Returns every record with its status.
    """
    output = JobOutput.of(spark, "read_catalogue_csv", output_dir)
    lines = read_table(spark, data_dir, "catalogue_lines")
    files = checkpoint(deliveries.choose_files(lines))
    is_valid = F.col("status") == "ok"
    parsed = deliveries.parse_catalogue(lines, files)
    records = checkpoint(
        parsed.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
    )
    unusable_deliveries = files.filter(F.col("file_no").isNull()).select("delivery_id")
    run_concurrently(
        spark,
        lambda: output.parquet(
            "listings", records.filter(is_valid).drop("status", "raw_line")
        ),
        lambda: output.parquet(
            "quarantine", records.filter(~is_valid).drop(*CATALOGUE_SCHEMA)
        ),
        lambda: output.csv("unusable_deliveries", unusable_deliveries),
    )
    return records.drop("raw_line")


def delivery_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build labelled training rows from each delivery's first file that contains a record."""
    return label_deliveries(spark, table_path(data_dir, "catalogue_lines"), output_dir)


def label_deliveries(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Build a ``training_table`` from raw CSV lines with integer or fractional serial numbers.

    Missing durations are imputed with the per-file median, and other missing features with 0.
    Also writes ``chosen_files``, where ``file_no`` is empty for deliveries with no usable file.
    """
    output = JobOutput.of(spark, "delivery_training_table", output_dir)
    with (
        open_input(spark, input_path, TABLE_SCHEMAS["catalogue_lines"]) as lines,
        temporary_table(
            _derive_features(deliveries.parse_headers_and_records(lines))
        ) as parsed,
    ):
        files = checkpoint(deliveries.choose_non_empty_files(lines, parsed))
        records = parsed.dropna(subset="serial_value").drop("is_header")
        medians = files.join(
            grouped_medians(records, "duration_days", FILE_KEY), FILE_KEY, "left"
        )
        imputed_duration = F.coalesce("duration_days", "median", F.lit(0.0))
        training_df = join_lookup(records, medians, FILE_KEY, "inner")
        training_df = training_df.withColumn("duration_days", imputed_duration).drop(
            "median"
        )
        output.csv("chosen_files", files)
        return output.parquet("training_table", training_df)


def _derive_features(parsed: DataFrame) -> DataFrame:
    return catalogue.with_features(parsed).select(
        *FILE_KEY,
        "line_no",
        "is_header",
        "serial_value",
        "duration_days",
        *[F.zeroifnull(name).alias(name) for name in ZERO_IF_MISSING],
        catalogue.is_popular(),
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every delivered file, including files with an unexpected header."""
    return deliveries.infer_types(read_table(spark, data_dir, "catalogue_lines"))
