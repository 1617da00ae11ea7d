"""Read incoming Parquet files as a stream and process all available micro-batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import col
from tabforge.sources.outputs import JobOutput
from tabforge.sources.schemas import Schema, to_ddl

# Split a backlog into micro-batches of this many files to limit reprocessing after a crash.
MAX_FILES_PER_BATCH = 10_000
# By default Spark skips files over a week older than the newest. Raise the limit so backfills are
# processed, at the cost of tracking every file name indefinitely.
MAX_FILE_AGE = "365000d"
SECONDS_PER_DAY = 86_400


def read_stream(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet directory or single file as a stream, regardless of file age."""
    # Spark can only stream a single file if its path is a glob pattern.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(to_ddl(schema)).options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(f"{parent_dir}{separator}{{{name}}}")


def process_available_batches(
    stream_df: DataFrame,
    output: JobOutput,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``write_batch`` with each pending micro-batch of new or updated rows and its batch ID.

    An interrupted batch is replayed with the same batch ID, so ``write_batch`` must be
    idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=output.path("progress")).awaitTermination()


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(col(timestamp)) / SECONDS_PER_DAY)
    )
