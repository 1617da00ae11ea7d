"""Parse CSV files delivered as a table of raw text lines.

A delivery contains several candidate files, and each input row is one line of one file:
``delivery_id``, ``file_no`` (priority order), ``line_no`` (1-based) and ``raw_line``.
Lines are validated independently, so a file of any size is distributed across all tasks. Parsing
uses regexes because Spark's CSV reader silently repairs invalid quoting instead of reporting it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import finite
from tabforge.operators.joins import join_lookup
from tabforge.runtime import spread
from tabforge.sources.schemas import CATALOGUE_SCHEMA, CATALOGUE_HEADER

FILE_KEY = ["delivery_id", "file_no"]

# A field is either quoted, with inner quotes doubled, or contains no commas or quotes. Possessive
# quantifiers prevent backtracking, so matching is linear in the line length.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
SERIAL_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Maps each numeric type, from narrowest to widest, to the pattern its values must match.
NUMERIC_TYPE_PATTERNS = {"bigint": INTEGER_PATTERN, "double": DECIMAL_PATTERN}


def choose_files(lines: DataFrame) -> DataFrame:
    """Return each delivery's first ``file_no`` with the catalogue header, or null if none."""
    first_valid_file = F.min(F.when(_is_catalogue_header(), F.col("file_no")))
    return lines.groupBy("delivery_id").agg(first_valid_file.alias("file_no"))


def parse_catalogue(lines: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Parse the selected files into records with their ``raw_line`` and a validation ``status``.

    The status is ``malformed`` if the line does not parse into the catalogue's field count,
    ``bad_serial`` if the first field is not an unsigned integer, and ``ok`` otherwise. Parsed
    columns are null unless the status is ``ok``.
    """
    records = lines.filter((F.col("line_no") > 1) & ~F.col("raw_line").isin("", "\r"))
    records = join_lookup(spread(records), selected_files, FILE_KEY, "left_semi")
    status = (
        F.when(~F.size("fields").eqNullSafe(len(CATALOGUE_SCHEMA)), "malformed")
        .when(_unquote(F.get("fields", 0)).rlike(SERIAL_NUMBER_PATTERN), "ok")
        .otherwise("bad_serial")
    )
    parsed_cols = [
        F.when(F.col("status") == "ok", _unquote(F.get("fields", i)))
        .cast(dtype)
        .alias(name)
        for i, (name, dtype) in enumerate(CATALOGUE_SCHEMA.items())
    ]
    validated = records.withColumn("fields", _split_fields(_line_text())).withColumn(
        "status", status
    )
    return validated.select(*FILE_KEY, "line_no", "status", *parsed_cols, "raw_line")


def parse_headers_and_records(lines: DataFrame) -> DataFrame:
    """Return each file's first line, with an ``is_header`` flag, and its parsed valid records.

    A valid record has the catalogue's field count. Its ``serial_value`` may be any finite decimal.
    """
    serial = _unquote(F.get("fields", 0))
    is_record = (F.col("line_no") > 1) & (F.size("fields") == len(CATALOGUE_SCHEMA))
    serial_value = F.when(
        is_record & serial.rlike(DECIMAL_PATTERN), finite(serial.try_cast("double"))
    )
    text_cols = [
        _unquote(F.get("fields", i)).alias(name)
        for i, name in enumerate(CATALOGUE_SCHEMA)
        if i
    ]
    # The explode blocks pushdown of the filter below, which would run the regex twice per line.
    tokenised = spread(lines).withColumn(
        "fields", F.explode(F.array(_split_fields(_line_text())))
    )
    return tokenised.select(
        *FILE_KEY,
        "line_no",
        _is_catalogue_header().alias("is_header"),
        serial_value.alias("serial_value"),
        *text_cols,
    ).filter("line_no = 1 OR serial_value IS NOT NULL")


def choose_non_empty_files(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each delivery's first ``file_no`` with the catalogue header and a record, or null."""
    is_usable = F.bool_or("is_header") & (F.count("serial_value") > 0)
    usable_files = (
        parsed.groupBy(FILE_KEY).agg(is_usable.alias("is_usable")).filter("is_usable")
    )
    selected_files = usable_files.groupBy("delivery_id").agg(
        F.min("file_no").alias("file_no")
    )
    return (
        lines.select("delivery_id")
        .distinct()
        .join(selected_files, "delivery_id", "left")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Return the name, record counts and narrowest inferred type of each column in each file.

    Only well-formed lines with the same field count as the header count as records. They are
    aggregated by field count first, so the headers are joined to aggregates instead of raw lines.
    """
    join_keys = [*FILE_KEY, "width", "place"]
    headers = _explode_fields(lines.filter(F.col("line_no") == 1), _header_text())
    data_fields = _explode_fields(
        spread(lines.filter(F.col("line_no") > 1)), _line_text()
    )
    value = F.col("value")
    type_index = F.coalesce(
        *[
            F.when(value.rlike(pattern), i)
            for i, pattern in enumerate(NUMERIC_TYPE_PATTERNS.values())
        ],
        F.when(value.isNotNull(), len(NUMERIC_TYPE_PATTERNS)),
    )
    column_stats = data_fields.groupBy(*join_keys).agg(
        F.count("*").alias("n_records"),
        F.count(value).alias("n_present"),
        F.max(type_index).alias("type_no"),
    )
    numeric_type = F.get(F.lit(list(NUMERIC_TYPE_PATTERNS)), "type_no")
    return headers.join(column_stats, join_keys, "left").select(
        *FILE_KEY,
        (F.col("place") + 1).alias("column_no"),
        value.alias("column_name"),
        F.zeroifnull("n_records").alias("n_records"),
        F.zeroifnull("n_present").alias("n_present"),
        F.coalesce(numeric_type, F.lit("string")).alias("inferred_type"),
    )


def _line_text() -> Column:
    line = F.col("raw_line")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _header_text() -> Column:
    """Return the header line with any leading byte-order mark (BOM) removed."""
    return F.regexp_replace(_line_text(), r"\A\x{FEFF}", "")


def _is_catalogue_header() -> Column:
    return (F.col("line_no") == 1) & (
        _header_text() == ",".join(CATALOGUE_HEADER.values())
    )


def _split_fields(text: Column) -> Column:
    """Split a line into raw fields. Return null if it is empty or has invalid quoting."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(f",({FIELD_PATTERN})")
    )
    return (
        F.when(text == "", None)
        .when(~text.contains('"'), F.split(text, ","))
        .when(text.rlike(VALID_LINE_PATTERN), fields)
    )


def _unquote(field: Column) -> Column:
    """Return a field's unquoted, unescaped value, or null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _explode_fields(lines: DataFrame, text: Column) -> DataFrame:
    """Explode each well-formed line into one row per field, with its field count as ``width``."""
    return (
        lines.select(*FILE_KEY, _split_fields(text).alias("fields"))
        .select(
            *FILE_KEY,
            # A nullable width or a non-outer explode would add a filter that reparses every line.
            F.coalesce(F.size("fields"), F.lit(0)).alias("width"),
            F.posexplode_outer("fields").alias("place", "field"),
        )
        .filter(F.col("place").isNotNull())
        .select(*FILE_KEY, "width", "place", _unquote(F.col("field")).alias("value"))
    )
