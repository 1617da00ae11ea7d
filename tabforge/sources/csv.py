"""Read and write round-trip-safe UTF-8 CSV with a header row.

Quoting follows RFC 4180. Whitespace, backslashes and line breaks inside values are preserved.
Nulls and empty strings are both written as an empty field and read back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import finite, is_floating
from tabforge.sources.schemas import Schema, to_ddl

DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size because a multiline CSV file is not splittable and is read by a single task.
MAX_RECORDS_PER_FILE = 1_000_000

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Matches a line that is a complete record regardless of preceding lines. Whitespace-only lines
# are excluded because Spark skips them when it splits a file.
RECORD_PATTERN = rf"\A(?![\x00-\x20]++\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    infer_types: bool = False,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory.

    With a schema, every file's header must match it and a malformed record fails the job. Without
    one, columns are strings unless ``infer_types`` is set, which costs an extra pass over the data.

    ``line_breaks`` enables multiline mode, in which files cannot be split across tasks. If unset,
    it is detected by a parallel scan that stops at the first line that is not a complete record.
    """
    if line_breaks is None:
        line_breaks = (
            not spark.read.text(path)
            .filter(~F.col("value").rlike(RECORD_PATTERN))
            .isEmpty()
        )
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "columnPruning": False,
    }
    reader = spark.read.options(**DIALECT, **strict_options, multiLine=line_breaks)
    if schema:
        return reader.schema(to_ddl(schema)).csv(path)
    return reader.csv(path, inferSchema=infer_types)


def write_csv(
    df: DataFrame, path: str, decimals: int | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` as CSV with the given save mode and return a DataFrame that reads it back.

    If ``decimals`` is set, floating-point columns are formatted to exactly that many decimal
    places, and their NaN and infinite values are written as empty fields.
    """
    if decimals is not None:
        pattern = F.lit(f"{0:.{decimals}f}")
        float_cols = [field.name for field in df.schema if is_floating(field)]
        df = df.withColumns(
            {
                name: F.call_function("format_number", finite(name), pattern)
                for name in float_cols
            }
        )
    writer = df.write.options(
        **DIALECT, emptyValue="", maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    writer.csv(path, mode=mode)
    return read_csv(df.sparkSession, path, dict(df.dtypes), line_breaks=True)
