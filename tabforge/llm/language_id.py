"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
matching context. If it was never seen after that context, the model encodes an escape and backs
off to the next shorter context, excluding the bytes already ruled out. A context's escape count
is its number of distinct next bytes (method C, Moffat 1990). Counts are frozen after training,
and the predicted language is the one that encodes the text in the fewest bits.

A byte string is packed into one integer: a leading 1 bit, then the bytes in big-endian order.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.arrays import (
    to_struct_array,
    lookup_sorted,
    iter_slices,
    text_bytes,
    apply_text_udf,
)
from tabforge.llm.documents import (
    join_documents,
    unpack_row,
    pack_row,
    with_struct_fields,
)
from tabforge.operators.joins import Measured
from tabforge.stages import PortableStage, Stage

UNDETERMINED = "und"
MAX_ORDER = 6
PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "code_bits": "double"}
PREDICTION_TYPE = ", ".join(map(" ".join, PREDICTION_FIELDS.items()))
HAS_LETTER = r"\p{L}"
# Broadcast up to this many codes (16 bytes each). Larger tables are joined to blocks of texts.
MAX_BROADCAST_CODES = 2**23
BLOCK_BYTES = 2**20


@dataclass(frozen=True)
class ContextTree:
    """One language's static PPM model: code lengths for each known n-gram and context escape."""

    keys: np.ndarray
    bits: np.ndarray

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the bits needed for each n-gram's last byte given the previous ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            suffixes = _gram_suffix(ngrams[pending], length)
            is_known, indices = lookup_sorted(self.keys, suffixes)
            bits[pending[is_known]] += self.bits[indices]
            pending = pending[~is_known]
            has_escape, indices = lookup_sorted(self.keys, -(suffixes[~is_known] >> 8))
            bits[pending[has_escape]] += self.bits[indices]
        return bits


@dataclass(eq=False)
class LanguageModel(PortableStage):
    """Predicts languages from a ``lang, key, bits`` table of code lengths.

    Each key is either an n-gram or, for an escape, a negated context.

    ``transform`` reads only ``text`` and appends three columns, replacing any with the same names:
    ``lang_pred``, its posterior probability ``score``, and ``code_bits``, the exact code length of
    the whole text in that language. Ties go to the language that sorts first. A text that is null
    or has no letters gets ``und`` with score 0 and a null length, as does every text if the model
    is empty. Duplicate rows get the same prediction, and empty input produces an empty result.

    A small code table is broadcast. For a large one, each block of distinct texts fetches the
    codes it needs through a join. Both strategies give bit-identical results.
    """

    codes: DataFrame
    order: int

    def _transform(self, docs: DataFrame) -> DataFrame:
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None))
        prediction = undetermined.cast(f"struct<{PREDICTION_TYPE}>")
        n_codes = self.codes.count()
        if n_codes > MAX_BROADCAST_CODES:
            rows = docs.select(pack_row(), F.sha2("text", 256).alias("digest"))
            joined = join_documents(rows, self._by_blocks(rows), "left", ["digest"])
            prediction = F.coalesce("prediction", prediction)
            return unpack_row(
                joined, **{name: prediction[name] for name in PREDICTION_FIELDS}
            )
        if n_codes:
            predict = partial(
                _predict,
                trees=build_context_trees(self.codes.toArrow()),
                order=self.order,
            )
            best_match = apply_text_udf(predict, PREDICTION_TYPE, "text")
            prediction = F.when(F.col("text").rlike(HAS_LETTER), best_match).otherwise(
                prediction
            )
        return with_struct_fields(docs, prediction)

    def _by_blocks(self, rows: DataFrame) -> DataFrame:
        """Return ``digest, prediction`` for each distinct text that contains a letter."""
        with_letters = rows.select("digest", "row.text").filter(
            F.col("text").rlike(HAS_LETTER)
        )
        texts, n_bytes = Measured.of(with_letters.dropDuplicates(["digest"]))
        block_id = F.pmod(F.xxhash64("digest"), math.ceil(n_bytes / BLOCK_BYTES) or 1)
        blocks = texts.withColumn("block", block_id).groupBy("block")
        lookup_keys = blocks.applyInArrow(
            _make_key_extractor(self.order), "asker bigint, key bigint"
        )
        block_codes = lookup_keys.join(self.codes.hint("merge"), "key").groupBy("asker")
        schema = f"digest string, prediction struct<{PREDICTION_TYPE}>"
        return blocks.cogroup(block_codes).applyInArrow(
            _make_block_scorer(self.order), schema
        )


@dataclass(eq=False)
class LanguageIdentifier(Stage):
    """Fits one PPM model per language, with contexts of up to ``order`` bytes.

    All rows with a non-null ``lang`` and ``text`` are used. Counts are never pruned, regardless of
    the number of languages and n-grams.
    """

    order: int = 4

    def _fit(self, docs: DataFrame) -> LanguageModel:
        if not 0 <= self.order <= MAX_ORDER:
            raise ValueError(f"order must be between 0 and {MAX_ORDER}")
        counts = Measured.of(self._gram_counts(docs)).rows
        return LanguageModel(
            Measured.of(_compute_code_lengths(counts)).rows, self.order
        )

    def _gram_counts(self, docs: DataFrame) -> DataFrame:
        """Return ``lang, gram, n`` counts, with the n-gram minus its first byte as ``shorter``.

        Tasks count only the longest n-grams; lower-order counts are aggregated from those.
        """
        max_order_counts = (
            docs.select(F.col("lang").cast("string"), "text")
            .dropna()
            .mapInArrow(
                partial(_count, order=self.order), "lang string, gram bigint, n bigint"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
        )
        suffixes = [
            F.col("gram") % 256**length + 256**length
            for length in range(self.order + 2)
        ]
        pairs = [
            F.struct(b.alias("gram"), a.alias("shorter")) for a, b in pairwise(suffixes)
        ]
        suffix_counts = max_order_counts.select("lang", F.inline(F.array(*pairs)), "n")
        return suffix_counts.groupBy("lang", "gram", "shorter").agg(
            F.sum("n").alias("n")
        )


def build_context_trees(codes: pa.Table) -> dict[str, ContextTree]:
    """Build a context tree for each language in a code table, sorted by language."""
    encoded = codes["lang"].combine_chunks().dictionary_encode()
    lang_ids, keys, bits = (
        col.to_numpy() for col in (encoded.indices, codes["key"], codes["bits"])
    )
    indices_by_lang = np.split(
        np.lexsort((keys, lang_ids)), np.bincount(lang_ids).cumsum()[:-1]
    )
    trees = [ContextTree(keys[indices], bits[indices]) for indices in indices_by_lang]
    return dict(sorted(zip(encoded.dictionary.to_pylist(), trees)))


def _compute_code_lengths(counts: DataFrame) -> DataFrame:
    """Compute the code length of each n-gram and context escape from the n-gram counts.

    At most 256 distinct bytes can follow or precede a context, so the join keys are not skewed.
    """
    backoff_counts = counts.selectExpr("lang", "gram AS shorter", "n AS in_shorter")
    ngrams = counts.withColumn("context", F.shiftright("gram", 8))
    contexts = Measured.of(
        ngrams.join(backoff_counts.hint("merge"), ["lang", "shorter"], "left")
        .groupBy("lang", "context", F.shiftright("shorter", 8).alias("shorter"))
        .agg(
            F.count("*").alias("n_distinct"),
            F.sum(F.col("n") + 1).alias("mass"),
            F.sum("in_shorter").alias("excluded"),
        )
    ).rows.hint("merge")
    backoff_contexts = contexts.selectExpr(
        "lang", "context AS shorter", "mass AS shorter_mass"
    )
    # An escape excludes bytes from the backoff context; fold that correction into its cost.
    exclusion_factor = (
        "coalesce((shorter_mass - excluded) / shorter_mass, 256 - n_distinct)"
    )
    escape_codes = contexts.join(
        backoff_contexts, ["lang", "shorter"], "left"
    ).selectExpr(
        "lang",
        "-context AS key",
        f"log2(mass / n_distinct) + log2({exclusion_factor}) AS bits",
    )
    ngram_codes = ngrams.join(contexts, ["lang", "context"]).selectExpr(
        "lang", "gram", "log2(mass / n)"
    )
    return escape_codes.union(ngram_codes)


def _make_key_extractor(order: int) -> Callable:
    def extract_keys(block: pa.Table) -> pa.Table:
        longest = np.unique(_byte_ngrams(block["text"].combine_chunks(), order)[0])
        ngrams = np.concatenate(
            [_gram_suffix(longest, length) for length in range(1, order + 2)]
        )
        keys = pa.array(np.concatenate([ngrams, -(ngrams >> 8)])).unique()
        return pa.table({"asker": pa.repeat(block["block"][0], len(keys)), "key": keys})

    return extract_keys


def _make_block_scorer(order: int) -> Callable:
    def score_block(block: pa.Table, codes: pa.Table) -> pa.Table:
        prediction = _predict(
            block["text"].combine_chunks(), build_context_trees(codes), order
        )
        return pa.table({"digest": block["digest"], "prediction": prediction})

    return score_block


def _gram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    sentinel_bit = np.int64(1) << 8 * length
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def _byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with the previous ``order`` bytes, and return the n-grams and text offsets.

    Each text is left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = text_bytes(texts)
    byte_windows = np.ndarray(len(data), ">i8", np.pad(data, (7, 1)), strides=(1,))
    ngrams = byte_windows.astype(np.int64)
    for position in range(order):
        indices = offsets[:-1] + position
        ngrams[indices[indices < offsets[1:]]] |= -1 << 8 * (position + 1)
    return _gram_suffix(ngrams, order + 1), offsets


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in iter_slices(texts):
                ngrams, counts = np.unique(
                    _byte_ngrams(texts[rows], order)[0], return_counts=True
                )
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": languages, "gram": ngrams, "n": counts})


def _predict(texts: pa.Array, trees: Mapping[str, ContextTree], order: int) -> pa.Array:
    ngrams, offsets = _byte_ngrams(texts, order)
    encoded = pa.array(ngrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    sort_order = np.argsort(distinct)
    has_bytes = np.diff(offsets) > 0
    bits = np.zeros((len(trees), len(texts)))
    costs = np.empty(len(distinct))
    for text_bits, tree in zip(bits, trees.values()):
        costs[sort_order] = tree.code_lengths(distinct[sort_order], order)
        text_bits[has_bytes] = np.add.reduceat(costs[indices], offsets[:-1][has_bytes])
    min_bits = bits.min(axis=0)
    return to_struct_array(
        lang_pred=pa.array(list(trees)).take(bits.argmin(axis=0)),
        score=1 / sum(np.exp2(min_bits - bits)),
        code_bits=min_bits,
    )
