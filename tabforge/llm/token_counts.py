"""Compute per-section token counts that sum to the document total.

Encoding sections separately gives incorrect counts because tokens can span section boundaries.
Instead, each document is encoded once and each token's character span is joined to the sections it
overlaps. A token that overlaps several sections is assigned to one by a configurable rule.
"""

import base64
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import ColumnOrName, col
from tabforge.llm.arrays import (
    to_list_array,
    to_struct_array,
    list_offsets,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    text_bytes,
    apply_text_udf,
)
from tabforge.llm.documents import with_struct_fields

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ALLOCATION_RULES = ("first", "last", "majority")
COUNTS_TYPE = (
    "n_tokens bigint, "
    "sections array<struct<start: bigint, end: bigint, n_tokens: bigint, n_crossing: bigint>>"
)


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a byte-level BPE vocabulary, given as a token-to-rank mapping.

    ``rule`` assigns a token that crosses a boundary to the section containing its ``first``
    character, its ``last`` character, or the ``majority`` of its characters, with ties going to the
    earlier section. A token containing part of a multi-byte character spans that whole character.
    Special token strings are encoded as plain text.

    ``by_section`` and ``by_field`` append ``n_tokens`` and ``sections``, replacing any columns with
    those names. Each section has its character span ``start, end``, its ``n_tokens``, and
    ``n_crossing``, the number of those tokens that cross its boundaries. Null text is treated as
    empty, and an empty section has no tokens. Each row is processed independently regardless of
    length, so duplicate rows get the same counts, empty input gives empty output, and no shuffle is
    needed.
    """

    ranks: Mapping[bytes, int]
    rule: str = "majority"
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if self.rule not in ALLOCATION_RULES:
            raise ValueError(
                f"rule must be one of {ALLOCATION_RULES}, not {self.rule!r}"
            )

    @classmethod
    def from_file(cls, path: str | Path, **kwargs: str) -> "TokenCounter":
        """Load a vocabulary file with one ``<token in base64> <rank>`` entry per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, **kwargs
        )

    def by_section(self, docs: DataFrame, delimiter: str = r"\n") -> DataFrame:
        """Count tokens per section, splitting ``text`` after each match of ``delimiter``.

        ``delimiter`` must be a bounded-length regex because it is used in a lookbehind.
        """
        return self._counted(
            docs, F.split(F.coalesce("text", F.lit("")), f"(?<={delimiter})(?!\\z)")
        )

    def by_field(
        self, df: DataFrame, fields: Sequence[ColumnOrName], separator: str = "\n"
    ) -> DataFrame:
        """Count tokens per field after concatenation. Separators belong to the preceding field."""
        *leading, last = [F.coalesce(col(field), F.lit("")) for field in fields]
        parts = [F.concat(field, F.lit(separator)) for field in leading]
        return self._counted(df, F.array(*parts, last))

    def _counted(self, df: DataFrame, parts: Column) -> DataFrame:
        lengths = F.transform(parts, lambda part: F.length(part))
        return with_struct_fields(
            df,
            apply_text_udf(self._count, COUNTS_TYPE, F.array_join(parts, ""), lengths),
        )

    def _count(self, texts: pa.Array, section_lengths: pa.Array) -> pa.Array:
        """Count tokens per text and section, treating the batch as one concatenated text.

        This works because tokens and sections both cover each text without gaps.
        """
        tokens = [self._encode(text) for text in texts.to_pylist()]
        byte_offsets = sizes_to_offsets(self._token_bytes[np.concatenate(tokens)])
        is_char_start = text_bytes(texts)[0] & 0xC0 != 0x80
        char_cumsum = np.cumsum(is_char_start)
        starts = char_cumsum[byte_offsets[:-1]] - 1
        ends = char_cumsum[byte_offsets[1:] - 1]

        bounds = sizes_to_offsets(section_lengths.flatten().to_numpy())
        section_ids, is_crossing = allocate_spans(starts, ends, bounds, self.rule)
        section_offsets = list_offsets(section_lengths)
        text_starts = bounds[section_offsets][segment_ids(section_offsets)]
        sections = to_struct_array(
            start=bounds[:-1] - text_starts,
            end=bounds[1:] - text_starts,
            n_tokens=np.bincount(section_ids, minlength=len(bounds) - 1),
            n_crossing=np.bincount(section_ids[is_crossing], minlength=len(bounds) - 1),
        )
        n_tokens = np.array([len(ids) for ids in tokens])
        return to_struct_array(
            n_tokens=n_tokens, sections=to_list_array(section_offsets, sections)
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoder.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's pre-tokenizer overflows its stack on a million consecutive spaces.
            parts = regex.findall(self.pattern, text)
            return np.concatenate(
                [self._merger.encode_to_numpy(part) for part in parts]
            )

    @cached_property
    def _encoder(self) -> tiktoken.Encoding:
        return self._encoding(self.pattern)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        lengths[list(self.ranks.values())] = [len(token) for token in self.ranks]
        return lengths


def allocate_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each span to a section delimited by ``bounds``, flagging spans that cross sections."""
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends, "left") - 1
    is_crossing = first < last
    if rule != "majority":
        return (first if rule == "first" else last), is_crossing
    n_overlaps = (last - first + 1)[is_crossing]
    span = np.repeat(np.flatnonzero(is_crossing), n_overlaps)
    section = concat_ranges(first[is_crossing], n_overlaps)
    overlap = np.minimum(ends[span], bounds[section + 1]) - np.maximum(
        starts[span], bounds[section]
    )
    max_overlap_idx = np.lexsort((-overlap, span))[sizes_to_offsets(n_overlaps)[:-1]]
    first[is_crossing] = section[max_overlap_idx]
    return first, is_crossing
