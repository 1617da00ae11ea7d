"""NumPy views of Arrow text batches, for work inside tasks that is done per batch, not per row."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.functions.columns import ColumnOrName

# Working arrays take some tens of bytes per byte of text, so batches are cut to about this size.
SLICE_BYTES = 2**20

IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def apply_text_udf(
    compute: Callable[..., pa.Array],
    return_type: str,
    text: ColumnOrName,
    *others: ColumnOrName,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function of Arrow arrays to a text column and others, a bounded slice at a time."""

    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = iter_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [compute(*[column[rows] for column in columns]) for rows in parts]
        )

    return F.arrow_udf(in_slices, return_type)(text, *others)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows that hold at most ``slice_bytes`` of text besides their last row."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    return (
        slice(first, last) for first, last in pairwise([0, *cuts.tolist(), len(texts)])
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets. Null counts as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of runs laid end to end, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Runs laid end to end as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of one length as an Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_offsets(lists: pa.Array) -> np.ndarray:
    """The offsets of lists within their flattened values. Null counts as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the sorted keys, of which there is at least one, and where."""
    places = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    found = keys[places] == values
    return found, places[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers, with the shifts and multipliers of SplitMix64."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every ``n`` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    combined = np.zeros(count, np.uint64)
    for step in range(n):
        combined *= HASH_MULTIPLIER
        combined += hashes[step : step + count]
    return mix64(combined)


def ngram_starts(offsets: np.ndarray, n: int) -> np.ndarray:
    """The positions from which ``n`` consecutive elements lie between the same two offsets."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - n + 1, 0))


@dataclass(frozen=True)
class Words:
    """The words of several texts end to end: their byte spans, hashes, and offsets by text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        data: np.ndarray,
        edges: np.ndarray,
        in_word: np.ndarray = IS_NON_WHITESPACE,
    ) -> "Words":
        """Split the texts that lie between ``edges`` into runs of the bytes marked ``in_word``."""
        inside = in_word[data]
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = inside[1:] & inside[:-1]
        continues[edges] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        ends = np.flatnonzero(inside & ~continues[1:]) + 1
        return cls(
            starts,
            ends,
            _span_hashes(data, starts, ends),
            np.searchsorted(starts, edges),
        )


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans of any length, eight bytes at a time."""
    eight_from = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    n_limbs = (ends - starts + 7) // 8
    limb_starts = np.repeat(starts, n_limbs) + 8 * concat_ranges(0, n_limbs)
    remaining = np.repeat(ends, n_limbs) - limb_starts
    limbs = eight_from[limb_starts] << (8 * np.maximum(8 - remaining, 0)).astype(
        np.uint64
    )
    return np.add.reduceat(
        mix64(limbs ^ mix64(remaining)), sizes_to_offsets(n_limbs)[:-1]
    )
