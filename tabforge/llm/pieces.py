"""SentencePiece encoding and decoding, using a parallel scan for oversized documents.

Oversized documents are split into chunks and processed in two distributed passes: the first
computes each chunk's transfer matrix, and the second backtraces its part of the best path. In
between, only the small matrices are grouped by document to resolve the states at the chunk
boundaries. See ``piece_lattice`` for the algebra.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabforge.functions.columns import ColumnOrName, col
from tabforge.llm.arrays import to_struct_array, apply_text_udf
from tabforge.llm.documents import unpack_row, pack_row
from tabforge.llm.piece_lattice import Lattice, viterbi_states
from tabforge.runtime import checkpoint

CHUNK_KEY = ["digest", "chunk_no"]
CHUNK_COLUMNS = ("text", "begin", "end")
CHUNK_SCHEMA = "digest string, chunk_no bigint, text string, begin bigint, end bigint"
ENCODED_TYPE = "ids array<int>, round_trip boolean"
# Larger slices benefit more from word deduplication.
SLICE_BYTES = 2**21


@dataclass(frozen=True)
class PieceCodec:
    """Encodes and decodes text with a serialised SentencePiece BPE model that has byte fallback.

    Texts longer than ``giant_chars`` characters are distributed across tasks in chunks of
    ``chunk_chars``. The rest are encoded whole, without a shuffle. Both paths produce the same ids.
    """

    model: bytes
    giant_chars: int = 32_768
    chunk_chars: int = 8_192

    def __post_init__(self) -> None:
        lattice = Lattice(self.model)
        if not lattice.processor.is_byte(lattice.processor.piece_to_id("<0x00>")):
            raise ValueError("the model must fall back on bytes")
        if self.chunk_chars < 2 * lattice.longest:
            raise ValueError(f"chunk_chars must be at least {2 * lattice.longest}")

    @classmethod
    def from_file(cls, path: str | Path, **settings: int) -> "PieceCodec":
        """Load a ``.model`` file. The model ships with the job, so executors need no local copy."""
        return cls(Path(path).read_bytes(), **settings)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``piece_ids`` and ``round_trip`` (whether the ids decode to ``text``).

        A null text gives null ids, and an empty text an empty list. Duplicate rows are preserved,
        but row order is not. Identical oversized texts are encoded once. Ties between merges go to
        the leftmost, as in the native encoder. Other columns pass through, and empty input gives
        an empty result.
        """
        is_oversized = F.coalesce(F.length("text") > self.giant_chars, F.lit(False))
        encode = partial(_encode_whole, Lattice(self.model))
        encoded = apply_text_udf(encode, ENCODED_TYPE, "text", slice_bytes=SLICE_BYTES)
        regular_df = docs.where(~is_oversized).select(
            pack_row(), F.inline(F.array(encoded))
        )

        oversized_df = docs.where(is_oversized).select(
            pack_row(), F.sha2("text", 256).alias("digest")
        )
        scan_df = checkpoint(
            self._scan(oversized_df.select("digest", "row.text")).withColumn(
                "round_trip", F.sha2(self.decode("ids"), 256) == F.col("digest")
            )
        )
        rows = regular_df.union(
            oversized_df.join(scan_df.hint("merge"), "digest").drop("digest")
        )
        ids = F.when(F.col("row.text").isNotNull(), F.col("ids"))
        return unpack_row(rows, piece_ids=ids, round_trip=F.col("round_trip"))

    def decode(self, piece_ids: ColumnOrName) -> Column:
        """Decode a column of piece id lists to text, preserving nulls.

        This inverts ``encode`` up to the model's normalisation. In particular, U+2581, the
        SentencePiece whitespace marker, is decoded as a space.
        """
        lattice = Lattice(self.model)

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return lattice.decode(id_lists)

        return decode(col(piece_ids))

    def _scan(self, texts: DataFrame) -> DataFrame:
        """Encode each distinct text with the parallel scan and return ``digest, ids``."""
        lattice = Lattice(self.model)
        split_texts = partial(
            _split_into_chunks, lattice=lattice, chunk_chars=self.chunk_chars
        )
        chunks = checkpoint(
            texts.mapInArrow(split_texts, CHUNK_SCHEMA).dropDuplicates(CHUNK_KEY)
        )
        transfer_udf = _make_arrow_udf(
            lambda *chunk: [*lattice.transfer(*chunk)], "array<array<double>>"
        )
        states_udf = _make_arrow_udf(
            lambda matrices: [*pairwise(viterbi_states([*map(np.array, matrices)]))],
            "array<array<int>>",
        )
        states = (
            chunks.select(*CHUNK_KEY, transfer_udf(*CHUNK_COLUMNS).alias("matrix"))
            .groupBy("digest")
            .agg(_collect_in_chunk_order("matrix").alias("matrices"))
            .select(
                "digest",
                F.posexplode(states_udf("matrices")).alias("chunk_no", "states"),
            )
        )
        trace = partial(_encode_traced, lattice)
        state_cols = [F.col("states")[n] for n in (0, 1)]
        ids = apply_text_udf(
            trace, "array<int>", *CHUNK_COLUMNS, *state_cols, slice_bytes=SLICE_BYTES
        )
        traced = chunks.join(states.hint("merge"), CHUNK_KEY).select(
            *CHUNK_KEY, ids.alias("ids")
        )
        return traced.groupBy("digest").agg(
            F.flatten(_collect_in_chunk_order("ids")).alias("ids")
        )


def _collect_in_chunk_order(col_name: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("chunk_no", col_name)))[col_name]


def _make_arrow_udf(
    row_fn: Callable[..., list], return_type: str
) -> Callable[..., Column]:
    """Wrap a per-row function in an Arrow UDF. Intended for rows with thousands of characters."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_rows(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.concat_arrays([pa.array([row_fn(*row)], arrow_type) for row in rows])

    return F.arrow_udf(map_rows, return_type)


def _encode_whole(lattice: Lattice, texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    ids = lattice.encode(
        [lattice.original.normalize(text) for text in texts.to_pylist()]
    )
    return to_struct_array(ids=ids, round_trip=pc.equal(lattice.decode(ids), texts))


def _encode_traced(lattice: Lattice, *chunks_and_states: pa.Array) -> pa.Array:
    columns = [column.to_pylist() for column in chunks_and_states]
    return lattice.trace(list(map(lattice.stretch, *columns)))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], lattice: Lattice, chunk_chars: int
) -> Iterator[pa.RecordBatch]:
    """Normalise and chunk texts, with overlap on both sides for finding the boundary states."""
    for batch in batches:
        for digest, raw_text in zip(batch["digest"], batch["text"]):
            text = lattice.original.normalize(raw_text.as_py())
            boundaries = np.append(np.arange(0, len(text) or 1, chunk_chars), len(text))
            starts = np.maximum(boundaries[:-1] - lattice.longest, 0)
            yield pa.record_batch(
                {
                    "digest": pa.repeat(digest, len(starts)),
                    "chunk_no": np.arange(len(starts)),
                    "text": [
                        text[a : b + lattice.longest]
                        for a, b in zip(starts, boundaries[1:])
                    ],
                    "begin": boundaries[:-1] - starts,
                    "end": boundaries[1:] - starts,
                }
            )
