"""Remove duplicate passages from a corpus with a sparse suffix array.

``suffix_array`` selects and compares the suffixes. This module sorts them across the cluster,
merges the matches into spans and removes those spans from the texts. Only suffixes whose head
occurs more than once are sorted, and each carries only the few words that its windows cover.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.arrays import (
    to_list_array,
    to_struct_array,
    list_offsets,
    apply_text_udf,
)
from tabforge.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    compute_once,
    select_with_key,
    merge_documents,
    unpack_row,
    pack_row,
)
from tabforge.llm.suffix_array import MATCH_SCHEMA, SUFFIX_SCHEMA, SparseSuffixes
from tabforge.operators.joins import Measured

DEDUP_RESULT_TYPE = "text string, spans array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class PassageDedup:
    """Remove every word covered by a ``min_words``-word window that duplicates an earlier one.

    Occurrences are ordered by document id, then by position in the document. Null ids sort last,
    and different texts with the same id are ordered by hash. Rows with the same id and text count
    as one document and are not deduplicated against each other. Words are compared by hash,
    case-sensitively and ignoring the whitespace between them. Null, empty and short texts are
    unchanged, and long texts are searched in full. Other columns pass through, and empty input
    produces empty output.

    Very frequent passages do not skew the sort, which spreads equal suffixes across tasks.
    """

    min_words: int = 50
    head_words: int = 20

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Return all rows with deduplicated ``text``, adding or replacing three columns.

        ``n_repeated_words`` counts the words in repeated windows, including first occurrences, and
        ``n_removed_words`` counts those removed. ``removed_spans`` holds the ``start, end``
        character offsets of each removal in the original text, including trailing whitespace.
        """
        return unpack_row(
            self._cut(docs),
            text=F.col("text"),
            n_repeated_words=F.zeroifnull("n_repeated_words"),
            n_removed_words=F.zeroifnull("n_removed_words"),
            removed_spans=F.coalesce("cut.spans", F.array()),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return rows with deduplicated ``text``, dropping those whose words were all removed."""
        retained_docs = self._cut(docs).filter(
            F.col("cut").isNull() | F.col("text").rlike(WORD_PATTERN)
        )
        return unpack_row(retained_docs, text=F.col("text"))

    def _cut(self, docs: DataFrame) -> DataFrame:
        passages = _merge_spans(_resolve_undecided_matches(self._matches(docs)))
        joined = merge_documents(select_with_key(docs, pack_row()), passages, "left")
        affected_text = F.when(F.size("removed") > 0, F.col("row.text"))
        result = compute_once(
            apply_text_udf(
                _remove_word_spans, DEDUP_RESULT_TYPE, affected_text, "removed"
            )
        )
        return joined.withColumn("cut", result).withColumn(
            "text", F.coalesce("cut.text", "row.text")
        )

    def _matches(self, docs: DataFrame) -> DataFrame:
        """Sort the suffixes whose head is not unique, and compare adjacent ones."""
        sparse = SparseSuffixes(self.min_words, self.head_words)
        heads = select_with_key(
            docs, apply_text_udf(sparse.heads, "array<bigint>", "text").alias("heads")
        )
        exploded_heads = F.posexplode("heads").alias("anchor", "head")
        anchors = Measured.of(heads).rows.select(*DOC_KEY, exploded_heads)
        duplicate_heads = Measured.of(
            anchors.groupBy("head").count().filter("count > 1").select("head")
        )
        candidate_anchors = (
            anchors.join(duplicate_heads.join_side, "head", "left_semi")
            .groupBy(*DOC_KEY)
            .agg(F.collect_set("anchor").alias("anchors"))
        )
        texts = merge_documents(
            select_with_key(docs, "text"), candidate_anchors, "inner"
        )
        suffixes = texts.mapInArrow(sparse.suffixes, SUFFIX_SCHEMA)
        sort_keys = ["head", "after", *DOC_KEY, "position"]
        sorted_suffixes = suffixes.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return Measured.of(
            sorted_suffixes.mapInArrow(sparse.compare, MATCH_SCHEMA)
        ).rows


def _resolve_undecided_matches(matches: DataFrame) -> DataFrame:
    """Resolve undecided windows across suffix runs. Each run emits a given window at most once."""
    match_window = Window.partitionBy("head", "undecided")
    rank = F.dense_rank().over(
        match_window.orderBy(F.asc_nulls_last("doc_id"), "text_hash", "start")
    )
    resolved = (
        matches.filter(F.col("undecided").isNotNull())
        .withColumn("is_later", rank > 1)
        .withColumn("repeats", F.max("is_later").over(match_window))
        .filter("repeats")
    )
    columns = [*DOC_KEY, "start", "end", "is_later"]
    return (
        matches.filter(F.col("undecided").isNull())
        .select(columns)
        .union(resolved.select(columns))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Count each document's repeated words and merge later occurrences into disjoint spans."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end", "is_later")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start, end = (F.when(F.col("is_later"), F.col(name)) for name in ("start", "end"))
    n_uncovered = F.col("end") - F.greatest(
        "start", F.max("end").over(preceding_window)
    )
    is_new_span = start > F.coalesce(F.max(end).over(preceding_window), F.lit(-1))
    merged_spans = (
        spans.withColumns(
            {"n_new": F.greatest(n_uncovered, F.lit(0)), "opens": is_new_span}
        )
        .withColumn("stretch", F.count_if("opens").over(running_window))
        .groupBy(*DOC_KEY, "stretch")
        .agg(
            F.sum("n_new").alias("n_new"),
            F.min(start).alias("start"),
            F.max(end).alias("end"),
        )
    )
    removed_span = F.when(F.col("start").isNotNull(), F.struct("start", "end"))
    return merged_spans.groupBy(*DOC_KEY).agg(
        F.sum("n_new").alias("n_repeated_words"),
        F.sum(F.col("end") - F.col("start")).alias("n_removed_words"),
        F.sort_array(F.collect_list(removed_span)).alias("removed"),
    )


def _remove_word_spans(texts: pa.Array, word_spans: pa.Array) -> pa.Array:
    cleaned_texts, starts, ends = [], [], []
    for text, spans in zip(texts.to_pylist(), word_spans.to_pylist()):
        if spans:
            word_offsets = [
                word.start() for word in re.finditer(WORD_PATTERN, text)
            ] + [len(text)]
            starts += [word_offsets[span["start"]] for span in spans]
            ends += [word_offsets[span["end"]] for span in spans]
            retained_spans = zip(
                [0, *ends[-len(spans) :]], [*starts[-len(spans) :], len(text)]
            )
            text = "".join(text[start:end] for start, end in retained_spans)
        cleaned_texts.append(text)
    removed_spans = to_struct_array(
        start=np.array(starts, np.int64), end=np.array(ends, np.int64)
    )
    fields = [
        pa.array(cleaned_texts, pa.string()),
        to_list_array(list_offsets(word_spans), removed_spans),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "spans"], mask=texts.is_null())
