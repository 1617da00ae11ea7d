"""Corpus helpers for tokenizing text and joining results back to documents by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import ColumnOrName, col, quoted
from tabforge.operators.joins import join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOC_KEY = ("doc_id", "text_hash")


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(
        F.coalesce(col(text), F.lit("")), F.lit(WORD_PATTERN), 0
    )


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if ``func`` uses it inside a loop."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def compute_once(expr: Column) -> Column:
    """Wrap an expensive select expression so that downstream operators do not recompute it."""
    return F.explode(F.array(expr))


def select_with_key(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the ``DOC_KEY`` columns, followed by the given columns."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), *columns
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding the given columns or replacing those of the same name."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(quoted(name), value)
    return rows.select(row.alias("row")).select("row.*")


def join_documents(
    rows: DataFrame, results: DataFrame, how: str, on: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Join document rows to a narrow table with one row per key, scanning the text only once."""
    return join_lookup(rows, results, on, how, salted=False)


def merge_documents(
    rows: DataFrame, results: DataFrame, how: str, on: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Join like :func:`join_documents`, with broadcasting disabled.

    Use this for results with array columns, which could be broadcast only for a small corpus.
    """
    return join_lookup(rows, results, on, how, max_broadcast_bytes=0, salted=False)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and append its fields, replacing columns with the same names."""
    field_names = df.select(struct_col).schema[0].dataType.names
    remaining_df = df.drop(*field_names)
    return df.select(remaining_df["*"], F.inline(F.array(struct_col)))
