"""Executor-side sparse suffix array operations: select suffixes and compare adjacent entries.

Every window of ``min_words`` words selects one content-defined position: the start of its *head*,
the n-gram of ``head_words`` words with the lowest hash (its minimiser). Identical windows select
the same head, and adjacent windows usually share one, so only about one suffix in sixteen is kept.
Comparing adjacent suffixes in sorted order extends each match to the right of the head, and
comparing them in order of their reversed left contexts extends it to the left. Two windows are
equal if and only if the match extends far enough in both directions, so no duplicate is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabforge.llm.arrays import (
    Words,
    to_list_array,
    list_offsets,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    ngram_starts,
    iter_slices,
    text_bytes,
)
from tabforge.llm.documents import DOC_KEY

WORD_BYTES = 4
SUFFIX_SCHEMA = "doc_id bigint, text_hash bigint, position bigint, head bigint, after binary, before binary"
MATCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, end bigint, is_later boolean, "
    "head bigint, undecided binary"
)


class Anchors(NamedTuple):
    """Minimiser positions for a batch of texts, with the context lengths around each head."""

    words: Words
    positions: np.ndarray
    heads: np.ndarray
    n_before: np.ndarray
    n_after: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """Start offset of each text's anchors."""
        return np.searchsorted(self.positions, self.words.offsets)


@dataclass(frozen=True)
class SparseSuffixes:
    """Extracts and compares suffixes at the minimisers (anchors) of all ``min_words`` windows."""

    min_words: int
    head_words: int

    def __post_init__(self) -> None:
        if not 0 < self.head_words < self.min_words:
            raise ValueError("head_words must be positive and less than min_words")

    @property
    def _reach(self) -> int:
        """Number of words in a window, excluding its head."""
        return self.min_words - self.head_words

    def _anchors(self, texts: pa.Array) -> Anchors:
        words = Words.of(*text_bytes(texts))
        heads = rolling_hashes(words.hashes, self.head_words)
        index_mask = np.uint64(2**32 - 1)
        sort_keys = heads & ~index_mask | np.arange(len(heads), dtype=np.uint64)
        starts = ngram_starts(words.offsets, self.min_words)
        argmins = (
            _sliding_min(sort_keys, self._reach + 1)[starts] & index_mask
        ).astype(np.int64)
        positions, first_idx, n_windows = np.unique(
            argmins, return_index=True, return_counts=True
        )
        n_before = positions - starts[first_idx]
        n_after = self._reach - n_before + n_windows - 1
        return Anchors(
            words, positions, heads[positions].view(np.int64), n_before, n_after
        )

    def heads(self, texts: pa.Array) -> pa.Array:
        """Return the head hash of each anchor, as one list per text."""
        anchors = self._anchors(texts)
        return to_list_array(anchors.offsets, anchors.heads)

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each requested anchor with its windows' right context and reversed left context."""
        for chunk in (
            batch[part] for batch in batches for part in iter_slices(batch["text"])
        ):
            anchors = self._anchors(chunk["text"])
            text_idx = segment_ids(list_offsets(chunk["anchors"]))
            anchor_idx = (
                anchors.offsets[text_idx] + chunk["anchors"].flatten().to_numpy()
            )
            positions, n_before, n_after = (
                arr[anchor_idx]
                for arr in (anchors.positions, anchors.n_before, anchors.n_after)
            )
            hashes = anchors.words.hashes.astype(np.uint32)
            left_context_idx = np.repeat(positions - 1, n_before) - concat_ranges(
                0, n_before
            )
            yield _build_keyed_batch(
                chunk,
                text_idx,
                position=positions - anchors.words.offsets[text_idx],
                head=anchors.heads[anchor_idx],
                after=_pack_words(
                    hashes[concat_ranges(positions + self.head_words, n_after)], n_after
                ),
                before=_pack_words(hashes[left_context_idx], n_before),
            )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the word spans of duplicate windows in each batch of sorted suffixes.

        The first and last head of a batch may continue in other batches. For those heads, the
        first local occurrence of each window is emitted with its words in ``undecided``.
        """
        for batch in batches:
            run = SuffixRun(batch, self._reach)
            later, first, undecided = run.classify_windows()
            for mask, is_later in ((later, True), (first, False)):
                rows = np.flatnonzero(mask.any(axis=1))
                max_left = self._reach - mask[rows, ::-1].argmax(axis=1)
                min_left = mask[rows].argmax(axis=1)
                yield self._spans(batch, rows, max_left, min_left, is_later)
            rows, n_left = np.nonzero(undecided)
            yield self._spans(
                batch, rows, n_left, n_left, False, run.window_words(rows, n_left)
            )

    def _spans(
        self,
        suffixes: pa.RecordBatch,
        rows: np.ndarray,
        max_left: np.ndarray,
        min_left: np.ndarray,
        is_later: bool,
        undecided: pa.Array | None = None,
    ) -> pa.RecordBatch:
        """Build spans of the windows starting ``min_left`` to ``max_left`` words before a head."""
        positions = suffixes["position"].to_numpy()[rows]
        return _build_keyed_batch(
            suffixes,
            rows,
            start=positions - max_left,
            end=positions - min_left + self.min_words,
            is_later=np.full(len(rows), is_later),
            head=suffixes["head"].take(rows),
            undecided=(
                pa.nulls(len(rows), pa.binary()) if undecided is None else undecided
            ),
        )


class SuffixRun:
    """A suffix array slice with the longest common prefix (LCP) lengths of adjacent entries."""

    def __init__(self, suffixes: pa.RecordBatch, reach: int) -> None:
        self.reach = reach
        self.heads = suffixes["head"].to_numpy()
        self.after, self.n_after = _unpack_words(suffixes["after"], reach)
        self.before, self.n_before = _unpack_words(suffixes["before"], reach)
        self.right_match = _common_prefix_lengths(self.heads, self.after)
        self.by_left = _sort_indices(suffixes, "head", "before")
        self.left_match = _common_prefix_lengths(
            self.heads[self.by_left], self.before[self.by_left]
        )

        location_key = [*DOC_KEY, "position"]
        self.by_place = _sort_indices(suffixes, *location_key)
        locations = suffixes.select(location_key).take(self.by_place)
        columns = [
            locations["doc_id"].is_null(),
            *[c.fill_null(0) for c in locations.columns],
        ]
        is_new_location = np.diff(np.column_stack(columns), axis=0, prepend=-1).any(
            axis=1
        )
        self.by_place = self.by_place[is_new_location]

    def classify_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks for later duplicates, first occurrences of duplicates and undecided windows.

        Each mask has one row per suffix and one column per left context length.
        """
        later, first, undecided = np.zeros((3, len(self.heads), self.reach + 1), bool)
        is_boundary_head = np.isin(self.heads, self.heads[[0, -1]])
        left_group_ids = np.empty(len(self.heads), np.int64)
        for n_left in range(self.reach + 1):
            n_right = self.reach - n_left
            left_group_ids[self.by_left] = np.cumsum(self.left_match < n_left)
            window_keys = np.cumsum(self.right_match < n_right) << 32 | left_group_ids
            has_window = (self.n_before >= n_left) & (self.n_after >= n_right)
            rows = self.by_place[has_window[self.by_place]]
            _, earliest, n = np.unique(
                window_keys[rows], return_index=True, return_counts=True
            )
            earliest = rows[earliest]
            later[rows, n_left] = True
            later[earliest, n_left] = False
            first[earliest[n > 1], n_left] = True
            undecided[earliest, n_left] = is_boundary_head[earliest]
        return later, first, undecided

    def window_words(self, rows: np.ndarray, n_left: np.ndarray) -> pa.Array:
        """Pack the head offset and context words to distinguish windows that share a head."""
        is_left = np.arange(self.reach) < n_left[:, None]
        words = np.where(is_left, self.before[rows], self.after[rows, ::-1])
        window_keys = np.column_stack([n_left.astype(np.uint32), words])
        return _pack_words(window_keys.ravel(), np.full(len(rows), self.reach + 1))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: object
) -> pa.RecordBatch:
    return pa.record_batch({name: batch[name].take(rows) for name in DOC_KEY} | columns)


def _pack_words(words: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (WORD_BYTES * sizes_to_offsets(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _unpack_words(packed: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(packed)
    lengths = np.diff(offsets) // WORD_BYTES
    words = np.zeros((len(packed), width), np.uint32)
    words[np.arange(width) < lengths[:, None]] = data.view(np.uint32)
    return words, lengths


def _sort_indices(batch: pa.RecordBatch, *names: str) -> np.ndarray:
    order = pc.sort_indices(batch, sort_keys=[(name, "ascending") for name in names])
    return order.to_numpy().astype(np.intp)


def _common_prefix_lengths(heads: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or -1 if their heads differ."""
    lcp = np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)
    return np.concatenate([[-1], np.where(heads[1:] == heads[:-1], lcp, -1)])
