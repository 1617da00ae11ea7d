"""Document quality scoring with attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. Each passage is represented by byte,
word-length and repetition features, and encoded by a learned layer. Gated attention learns which
passages matter most, so that a low-quality section is not averaged out in a long document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import ColumnOrName, col
from tabforge.llm.arrays import (
    Words,
    to_list_array,
    to_struct_array,
    list_offsets,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    ngram_starts,
    mix64,
    text_bytes,
    apply_text_udf,
)
from tabforge.llm.attention import GatedAttention
from tabforge.llm.documents import WORD_PATTERN, with_struct_fields
from tabforge.models.backprop import adam_step
from tabforge.runtime import create_small_df
from tabforge.stages import PortableStage, Stage

LENGTH_BINS = 16
REPEAT_SIZES = (1, 2, 5)
N_FEATURES = 256 + LENGTH_BINS + 2 * len(REPEAT_SIZES) + 1
SCORE_TYPE = "score double, attention array<float>"


@dataclass(eq=False)
class QualityModel(PortableStage):
    """A trained document quality model.

    ``transform`` reads only ``text`` and appends ``score``, the probability of label 1, and
    ``attention``, the weight of each passage in order. Existing columns with those names are
    replaced. Texts are never truncated. A null text or one without words has no passages and
    scores 0. Duplicate rows get the same result, and empty input gives an empty result.
    """

    parameters: Sequence[float]
    n_encoded: int
    n_gates: int
    passage_words: int

    def _transform(self, docs: DataFrame) -> DataFrame:
        score = partial(
            _score,
            network=GatedAttention(N_FEATURES, self.n_encoded, self.n_gates),
            parameters=np.asarray(self.parameters, np.float64),
            passage_words=self.passage_words,
        )
        return with_struct_fields(docs, apply_text_udf(score, SCORE_TYPE, "text"))


@dataclass(eq=False)
class QualityClassifier(Stage):
    """Trains a quality model on texts that contain words and whose ``label`` column is 0 or 1.

    Training samples whole texts in seeded hash order, up to ``max_documents`` texts and
    ``max_bytes`` in total. Texts are deduplicated and their labels averaged. With no training
    data, every text that contains words scores 0.5.
    """

    label: str = "label"
    max_documents: int = 8_000
    max_bytes: int = 24 * 2**20
    passage_words: int = 64
    n_encoded: int = 32
    n_gates: int = 16
    steps: int = 2_000
    batch_size: int = 32
    step_size: float = 0.01
    l2: float = 1e-4
    seed: int = 42

    def fit_by_id(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit using a table with one label per ``doc_id``. The label join shuffles no text."""
        candidates = self._offers(docs, "doc_id")
        labelled = labels.select("doc_id", col(self.label).alias("y"))
        return self._trained(docs, candidates.join(labelled.hint("merge"), "doc_id"))

    def _fit(self, docs: DataFrame) -> QualityModel:
        return self._trained(docs, self._offers(docs, col(self.label).alias("y")))

    def _offers(self, docs: DataFrame, extra_col: ColumnOrName) -> DataFrame:
        """Select the sampling hash (``lot``), byte size and ``extra_col`` for texts with words."""
        columns = [
            self._lot().alias("lot"),
            F.octet_length("text").alias("n_bytes"),
            extra_col,
        ]
        return docs.filter(F.col("text").rlike(WORD_PATTERN)).select(columns)

    def _lot(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "text")

    def _trained(self, docs: DataFrame, candidates: DataFrame) -> QualityModel:
        network = GatedAttention(N_FEATURES, self.n_encoded, self.n_gates)
        rng = np.random.default_rng(self.seed)
        state = np.outer([1, 0, 0], network.initial_parameters(rng)).astype(np.float32)
        x, offsets, labels = self._sample(docs, candidates)
        if not len(labels):
            return QualityModel(
                0 * state[0], self.n_encoded, self.n_gates, self.passage_words
            )
        sizes = np.diff(offsets)
        for step in range(self.steps):
            bags = rng.integers(len(labels), size=self.batch_size)
            passages = x[concat_ranges(offsets[bags], sizes[bags])]
            gradient = network.gradient(
                state[0], passages, sizes_to_offsets(sizes[bags]), labels[bags]
            )
            step_size = self.step_size * (1 - step / self.steps)
            adam_step(state, gradient + self.l2 * state[0], step + 1, step_size)
        return QualityModel(state[0], self.n_encoded, self.n_gates, self.passage_words)

    def _sample(self, docs: DataFrame, candidates: DataFrame) -> tuple[np.ndarray, ...]:
        """Sample training texts and return their passage features, per-text offsets and labels."""
        texts = (
            candidates.filter(F.col("y").isin(0, 1))
            .groupBy("lot")
            .agg(F.avg("y"), F.max("n_bytes"))
        )
        labels, remaining_bytes = {}, self.max_bytes
        for sample_hash, label, n_bytes in texts.orderBy("lot").take(
            self.max_documents
        ):
            if n_bytes <= remaining_bytes:
                labels[sample_hash], remaining_bytes = label, remaining_bytes - n_bytes
        keys_df = create_small_df(
            docs.sparkSession, [(key,) for key in labels], "lot bigint"
        )
        hashed_df = docs.select(self._lot().alias("lot"), "text")
        sample_df = hashed_df.join(
            F.broadcast(keys_df), "lot", "left_semi"
        ).dropDuplicates(["lot"])
        feature_fn = partial(_flat_features, passage_words=self.passage_words)
        table = sample_df.select(
            "lot", apply_text_udf(feature_fn, "array<float>", "text")
        ).toArrow()
        features = table.sort_by("lot").column(1).combine_chunks()
        x = features.flatten().to_numpy().reshape(-1, N_FEATURES)
        return (
            x,
            list_offsets(features) // N_FEATURES,
            np.array([*labels.values()], np.float32),
        )


def passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split into the fewest evenly sized passages of at most ``passage_words`` words.
    The features are the square roots of the normalised byte and word-length histograms, the
    fractions of n-grams seen earlier in the passage and in the text, and the log of the passage's
    relative length.
    """
    data, byte_offsets = text_bytes(texts)
    words = Words.of(data, byte_offsets)
    n_words = np.diff(words.offsets)
    text_ids = segment_ids(words.offsets)
    n_passages = -(-n_words // passage_words)
    offsets = sizes_to_offsets(n_passages)
    passage_ids = (
        offsets[text_ids]
        + concat_ranges(0, n_words) * n_passages[text_ids] // n_words[text_ids]
    )
    sizes = np.bincount(passage_ids, minlength=offsets[-1])

    def sqrt_histogram(rows: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(rows * n_bins + bins, minlength=len(sizes) * n_bins)
        counts = counts.reshape(-1, n_bins).astype(np.float32)
        return np.sqrt(counts / counts.sum(axis=1, keepdims=True))

    lengths = words.ends - words.starts
    columns = [
        sqrt_histogram(
            np.repeat(passage_ids, lengths),
            data[concat_ranges(words.starts, lengths)],
            256,
        ),
        sqrt_histogram(passage_ids, np.minimum(lengths, LENGTH_BINS) - 1, LENGTH_BINS),
    ]
    for n in REPEAT_SIZES:
        starts = ngram_starts(words.offsets, n)
        ngrams = rolling_hashes(words.hashes, n)[starts] ^ mix64(text_ids[starts])
        order = np.argsort(ngrams, kind="stable")
        dup_idx = np.flatnonzero(np.diff(ngrams[order]) == 0)
        earlier = passage_ids[starts[order[dup_idx]]]
        later = passage_ids[starts[order[dup_idx + 1]]]
        for repeats in (later[earlier == later], later):
            columns.append(np.bincount(repeats, minlength=len(sizes)) / sizes)
    columns.append(np.log(sizes / passage_words))
    return np.column_stack(columns).astype(np.float32), offsets


def _flat_features(texts: pa.Array, passage_words: int) -> pa.Array:
    x, offsets = passage_features(texts, passage_words)
    return to_list_array(N_FEATURES * offsets, x.ravel())


def _score(
    texts: pa.Array, network: GatedAttention, parameters: np.ndarray, passage_words: int
) -> pa.Array:
    x, offsets = passage_features(texts, passage_words)
    result = network.forward(parameters, x, np.unique(offsets))
    scores = np.zeros(len(texts))
    # Round for reproducibility: a matrix product's last digits depend on the row's batch position.
    scores[np.diff(offsets) > 0] = result.probability.ravel().round(9)
    attention = to_list_array(offsets, result.attention.ravel().astype(np.float32))
    return to_struct_array(score=scores, attention=attention)
