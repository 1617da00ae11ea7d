"""Schemas of the giveaway tables and input schema validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from tabforge.functions.columns import col, quoted

Schema = Mapping[str, str]

CATALOGUE_SCHEMA: Schema = {
    "serial_no": "bigint",
    "game": "string",
    "start_text": "string",
    "end_text": "string",
    "genre": "string",
}

# Maps each catalogue column to its header name in a CSV export.
CATALOGUE_HEADER = {
    "serial_no": "serial no.",
    "game": "Game",
    "start_text": "Start",
    "end_text": "End",
    "genre": "Genre",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "giveaways": CATALOGUE_SCHEMA,
    "giveaway_feed": {
        "change_id": "bigint",
        **CATALOGUE_SCHEMA,
        "changed_at": "timestamp",
    },
    "catalogue_lines": {
        "delivery_id": "bigint",
        "file_no": "int",
        "line_no": "bigint",
        "raw_line": "string",
    },
    "game_ratings": {
        "game_id": "bigint",
        "days_available": "int",
        "popularity_score": "double",
        "start_year": "int",
        "start_month": "int",
        "genre_encoded": "int",
        "is_holiday": "int",
        "repeat_game": "int",
        "price_category": "string",
        "user_rating": "double",
    },
    "game_profiles": {
        "profile_id": "bigint",
        "game": "string",
        "duration_days": "int",
        "start_year": "int",
        "start_month": "int",
        "name_length": "int",
        "is_aaa": "int",
        "category_code": "int",
    },
    "binary_scores": {
        "run_id": "bigint",
        "example_id": "bigint",
        "model_name": "string",
        "true_label": "int",
        "predicted_label": "int",
        "probability": "double",
        "scored_at": "timestamp",
    },
    "rating_scores": {
        "run_id": "bigint",
        "game_id": "bigint",
        "actual_rating": "double",
        "predicted_linear": "double",
        "predicted_ridge": "double",
        "predicted_lasso": "double",
        "scored_at": "timestamp",
    },
    "category_scores": {
        "run_id": "bigint",
        "game_id": "bigint",
        "actual_code": "int",
        "predicted_code": "int",
        "probabilities": "array<double>",
    },
}


class UnusableInput(ValueError):
    """Raised when an input is missing, incomplete or malformed, or fails a job's validation."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``UnusableInput`` if any required columns are missing, listing all of them."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise UnusableInput(f"missing columns: {', '.join(missing)}")


def require_types(df: DataFrame, schema: Schema) -> None:
    """Raise ``UnusableInput`` listing any columns that cannot be safely cast to the schema.

    Only columns whose stored type differs from the expected type are scanned.
    """

    def is_invalid_cast(name: str) -> Column:
        value = col(name)
        cast_value = col(name).try_cast(schema[name])
        if isinstance(df.schema[name].dataType, FractionalType) and schema[
            name
        ].endswith("int"):
            return ~cast_value.eqNullSafe(value)
        return value.isNotNull() & cast_value.isNull()

    require_columns(df, schema)
    cast_cols = [name for name, dtype in df.dtypes if schema.get(name, dtype) != dtype]
    invalid_counts = (
        df.agg(*[F.count_if(is_invalid_cast(name)) for name in cast_cols]).first()
        if cast_cols
        else []
    )
    if errors := [
        f"{name} ({n} not {schema[name]})"
        for name, n in zip(cast_cols, invalid_counts)
        if n
    ]:
        raise UnusableInput(f"badly typed values in {', '.join(errors)}")


def require_key(df: DataFrame, key: str) -> None:
    """Raise ``UnusableInput`` if the key column contains nulls."""
    if not df.filter(col(key).isNull()).isEmpty():
        raise UnusableInput(f"the key {key} holds a null")


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns.

    Missing columns raise an error, whereas Spark's readers would silently fill them with nulls.
    """
    require_columns(df, schema)
    return df.selectExpr(
        *[
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        ]
    )
