"""Detect licence notices in documents with a paragraph classifier.

Logistic regressions on binary hashed word n-gram features predict whether a paragraph is a notice
and, if so, which licence families it grants. The training examples are notices, negated grants,
incidental mentions and clauses from licence texts, all embedded in prose from the corpus. A holdout
set calibrates the probabilities and the confidence threshold below which a notice is labelled
``unknown``. Each predicted family is then verified by similarity to its templates.

A paragraph ends at a blank line, or at a line break after the end of a sentence, so a notice
wrapped over several lines is not split.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tabforge.llm.arrays import (
    LOWERCASE_TABLE,
    Words,
    sizes_to_offsets,
    segment_ids,
    lookup_sorted,
    concat_ranges,
    rolling_hashes,
    ngram_starts,
    text_bytes,
    apply_text_udf,
)
from tabforge.llm.documents import WORD_PATTERN, bind, compute_once, with_struct_fields
from tabforge.llm.license_examples import Example, ExampleGenerator
from tabforge.llm.license_templates import NGRAM_SIZES, TemplateMatcher
from tabforge.llm.license_texts import FAMILIES, LicenseFamily
from tabforge.stages import PortableStage, Stage

UNKNOWN, PROPRIETARY = "unknown", "proprietary"
# A rights-reserved notice within this many characters of a grant is part of its copyright line.
MAX_COPYRIGHT_DISTANCE = 200
HOLDOUT_INTERVAL = 4
MIN_CHI_SQUARE = 12
EPOCHS, BATCH_SIZE, STEP_SIZE = 20, 64, 0.06

IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
    }
)


class _Finding(NamedTuple):
    start: int
    end: int
    family: str
    probability: float
    similarity: float
    confirmed: bool


@dataclass(frozen=True)
class Features:
    """A binary paragraph-by-n-gram matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, boundaries: np.ndarray, vocabulary: np.ndarray
    ) -> "Features":
        """Build the matrix from paragraph ``boundaries`` and a sorted ``vocabulary`` of hashes."""
        cells = []
        for rows, hashes in _ngrams(data, boundaries):
            found, columns = lookup_sorted(vocabulary, hashes)
            cells.append(rows[found] * len(vocabulary) + columns)
        cells = np.sort(np.concatenate(cells))
        rows, columns = np.divmod(
            cells[np.diff(cells, prepend=-1) > 0], len(vocabulary)
        )
        return cls(columns, np.searchsorted(rows, np.arange(len(boundaries))))

    def take(self, rows: np.ndarray) -> "Features":
        """Return the submatrix for the given row indices."""
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return Features(
            self.columns[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per n-gram."""
        non_empty = np.diff(self.offsets) > 0
        product = np.zeros((len(non_empty), matrix.shape[1]))
        product[non_empty] = np.add.reduceat(
            matrix[self.columns], self.offsets[:-1][non_empty]
        )
        return product


@dataclass(frozen=True)
class ScanContext:
    """Model state sent to executors. The first output detects a notice; the rest score families."""

    families: Sequence[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    min_confidence: float
    templates: TemplateMatcher
    min_similarity: float

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return each text's findings for paragraphs with a notice probability above 0.5."""
        data, offsets = text_bytes(texts)
        boundaries = _paragraph_boundaries(data, offsets)
        features = Features.of(data, boundaries, self.vocabulary)
        margins = features.times(self.weights[:, :1].copy())[:, 0] + self.biases[0]
        notice_rows = np.flatnonzero((margins > 0) & (np.diff(features.offsets) > 0))
        probs = _sigmoid(features.take(notice_rows).times(self.weights) + self.biases)
        char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
        similarities = cache(self.templates.similarities)
        results = [[] for _ in range(len(texts))]
        for row, (notice_prob, *family_probs) in zip(notice_rows, probs.tolist()):
            start, end = boundaries[row : row + 2]
            text_index = np.searchsorted(offsets, start, "right") - 1
            span = char_offsets[[start, end]] - char_offsets[offsets[text_index]]
            candidates = zip(self.families, family_probs)
            predicted = {
                name: prob for name, prob in candidates if prob >= self.min_confidence
            }
            for name, prob in (predicted or {UNKNOWN: 1}).items():
                similarity = similarities(
                    data[start:end].tobytes().decode(errors="replace")
                )[name]
                scores = (
                    notice_prob * prob,
                    similarity,
                    similarity >= self.min_similarity,
                )
                results[text_index].append(_Finding(*span.tolist(), name, *scores))
        return pa.array(
            map(_drop_copyright_near_grants, results), pa.list_(FINDING_TYPE)
        )


@dataclass(eq=False)
class LicenseModel(PortableStage):
    """A calibrated licence classifier, with its families and ``held_out`` evaluation metrics.

    ``transform`` adds two columns, replacing any with the same names. ``findings`` lists all
    notices in the text in order, with one entry per family, so no tie-breaking is needed. Each
    entry has the paragraph's character span ``start, end``, the ``family``, its ``probability``
    (the notice probability for ``unknown``), its template ``similarity``, and whether that
    similarity ``confirmed`` it. ``licenses`` is the sorted list of confirmed families.

    Rights-reserved notices near a grant are not reported. Null and empty texts produce empty lists,
    duplicate rows get identical results, and empty input produces empty output.
    """

    families: Mapping[str, LicenseFamily]
    vocabulary: Sequence[int]
    weights: Sequence[Sequence[float]]
    biases: Sequence[float]
    min_confidence: float
    min_similarity: float
    held_out: Mapping[str, float]

    @property
    def scan(self) -> ScanContext:
        """The model state that executors need to scan texts."""
        return ScanContext(
            list(self.families),
            np.array(self.vocabulary, np.uint64),
            np.asarray(self.weights),
            np.asarray(self.biases),
            self.min_confidence,
            TemplateMatcher(
                {name: LicenseFamily(*family) for name, family in self.families.items()}
            ),
            self.min_similarity,
        )

    def _transform(self, docs: DataFrame) -> DataFrame:
        def summarise_findings(findings: Column) -> Column:
            confirmed = F.filter(findings, lambda finding: finding["confirmed"])[
                "family"
            ]
            licenses = F.sort_array(F.array_distinct(confirmed))
            return F.struct(licenses.alias("licenses"), findings.alias("findings"))

        return_type = from_arrow_type(pa.list_(FINDING_TYPE)).simpleString()
        return with_struct_fields(
            docs,
            bind(
                apply_text_udf(self.scan.findings, return_type, "text"),
                summarise_findings,
            ),
        )


@dataclass(eq=False)
class LicenseScanner(Stage):
    """Train on ``examples_per_class`` notices per family, embedded in a bounded corpus sample.

    The sample contains up to ``prose_lines`` distinct lines of at most ``prose_chars`` characters,
    selected by lowest hash. Lines that match a template are then excluded, and an empty corpus
    yields an empty sample. The confidence threshold is at least 0.5 and is chosen so that about
    ``unknown_rate`` of the held-out grants of known families are labelled ``unknown``.
    """

    families: Mapping[str, LicenseFamily] = field(default_factory=FAMILIES.copy)
    prose_lines: int = 2_000
    prose_chars: int = 2_000
    examples_per_class: int = 300
    l2: float = 3e-4
    unknown_rate: float = 0.01
    min_similarity: float = 0.8
    seed: int = 42

    def examples(self, lines: Sequence[str]) -> list[Example]:
        """Generate training examples from sampled corpus lines."""
        similarities = map(TemplateMatcher(self.families).similarities, lines)
        max_scores = (max(scores.values(), default=0) for scores in similarities)
        prose = [
            line
            for line, score in zip(lines, max_scores)
            if score < self.min_similarity
        ]
        generator = ExampleGenerator(self.families, prose, self.seed)
        return [
            example
            for _ in range(self.examples_per_class)
            for example in generator.batch()
        ]

    def fit_examples(self, examples: Sequence[Example]) -> LicenseModel:
        """Fit the model on labelled paragraphs. Any of their n-grams may become a feature."""
        texts = [ex.text for ex in examples]
        rng = np.random.default_rng(self.seed)
        labels = np.array(
            [
                [ex.is_notice, *[name in ex.families for name in self.families]]
                for ex in examples
            ]
        )
        shuffled = rng.permutation(len(texts))
        holdout_rows, train_rows = np.split(shuffled, [len(texts) // HOLDOUT_INTERVAL])
        vocabulary = _select_ngrams(
            [texts[row] for row in train_rows], labels[train_rows]
        )
        features = _extract_features(texts, vocabulary)

        weights = np.zeros((len(vocabulary), labels.shape[1]))
        biases = np.zeros(labels.shape[1])
        order = np.concatenate([rng.permutation(train_rows) for _ in range(EPOCHS)])
        for start in range(0, len(order), BATCH_SIZE):
            rows = order[start : start + BATCH_SIZE]
            step = STEP_SIZE * (1 - start / len(order))
            self._descend(weights, biases, features.take(rows), labels[rows], step)

        margins = features.take(holdout_rows).times(weights) + biases
        labels = labels[holdout_rows]
        scales = _fit_calibration_scales(margins, labels)
        probs = _sigmoid(scales * margins)
        confidences = probs[:, 1:][labels[:, 1:]]
        threshold = max(float(np.quantile(confidences, self.unknown_rate)), 0.5)
        model_params = vocabulary, scales * weights, scales * biases, threshold
        metrics = _compute_metrics(probs, labels, threshold)
        return LicenseModel(self.families, *model_params, self.min_similarity, metrics)

    def _fit(self, docs: DataFrame) -> LicenseModel:
        return self.fit_examples(self.examples(self._sample_lines(docs)))

    def _sample_lines(self, docs: DataFrame) -> list[str]:
        """Sample distinct lines, at most one per text to keep the deduplication shuffle small."""
        lines = F.split("text", "\n")
        line = bind(lines, lambda arr: F.get(arr, F.pmod(F.hash("text"), F.size(arr))))
        candidates = docs.select(compute_once(line).alias("line"))
        usable = candidates.where(
            (F.length("line") <= self.prose_chars) & F.col("line").rlike(WORD_PATTERN)
        )
        ordered = usable.distinct().orderBy(
            F.xxhash64(F.lit(self.seed), "line"), "line"
        )
        return [row.line for row in ordered.take(self.prose_lines)]

    def _descend(
        self,
        weights: np.ndarray,
        biases: np.ndarray,
        batch: Features,
        y: np.ndarray,
        step: float,
    ) -> None:
        """Apply one gradient descent step in place. Family outputs are trained on notices only."""
        errors = _sigmoid(batch.times(weights) + biases) - y
        errors[:, 1:] *= y[:, :1]
        order = batch.columns.argsort()
        active_columns, starts = np.unique(batch.columns[order], return_index=True)
        gradients = np.add.reduceat(errors[segment_ids(batch.offsets)[order]], starts)
        weights[active_columns] -= step * (
            gradients + len(y) * self.l2 * weights[active_columns]
        )
        biases -= step * errors.sum(axis=0)


def _select_ngrams(texts: Sequence[str], labels: np.ndarray) -> np.ndarray:
    """Return the sorted hashes of repeated n-grams that pass a chi-square test for any label."""
    hashes = np.concatenate(
        [values for _, values in _ngrams(*text_bytes(pa.array(texts)))]
    )
    distinct, counts = np.unique(hashes, return_counts=True)
    repeated = distinct[counts > 1]
    features = _extract_features(texts, repeated)
    doc_freq = np.bincount(features.columns)
    rows = segment_ids(features.offsets)
    is_significant = np.zeros(len(repeated), bool)
    for label in labels.T:
        residual = np.bincount(features.columns, label[rows]) - doc_freq * label.mean()
        is_significant |= residual**2 > MIN_CHI_SQUARE * (1 + doc_freq * label.var())
    return repeated[is_significant]


def _fit_calibration_scales(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Find the margin scales that minimise log loss: one for notices, one for all families."""

    def find_best_scale(signed: np.ndarray) -> float:
        return min(
            np.geomspace(0.5, 2, 25), key=lambda s: np.logaddexp(0, -s * signed).sum()
        )

    signed = np.where(labels, margins, -margins)
    return np.append(
        find_best_scale(signed[:, 0]),
        [find_best_scale(signed[labels[:, 0], 1:])] * (labels.shape[1] - 1),
    )


def _compute_metrics(
    probs: np.ndarray, labels: np.ndarray, threshold: float
) -> dict[str, float]:
    """Compute family precision and recall, and 10-bin expected calibration error for notices."""
    predicted = (probs[:, :1] > 0.5) & (probs[:, 1:] >= threshold)
    actual = labels[:, 1:]
    bin_errors = np.bincount(
        (10 * probs[:, 0]).astype(int).clip(0, 9), probs[:, 0] - labels[:, 0]
    )
    return {
        "precision": float((predicted & actual).sum() / max(predicted.sum(), 1)),
        "recall": float(predicted[actual].mean()),
        "calibration_error": float(abs(bin_errors).sum() / len(labels)),
    }


def _drop_copyright_near_grants(findings: Sequence[_Finding]) -> list[_Finding]:
    grants = [f for f in findings if f.family != PROPRIETARY]
    starts = [grant.start for grant in grants]
    ends = [grant.end for grant in grants]

    def is_near_grant(finding: _Finding) -> bool:
        n_ended_before = bisect_left(ends, finding.start - MAX_COPYRIGHT_DISTANCE)
        return (
            bisect_right(starts, finding.end + MAX_COPYRIGHT_DISTANCE) > n_ended_before
        )

    return [f for f in findings if f.family != PROPRIETARY or not is_near_grant(f)]


def _paragraph_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    newlines = np.flatnonzero(data == ord("\n"))
    text_starts = offsets[np.searchsorted(offsets, newlines, "right") - 1]
    prev_pos = np.maximum(newlines - 1, text_starts)
    prev_pos = np.maximum(prev_pos - (data[prev_pos] == ord("\r")), text_starts)
    ends = newlines[np.isin(data[prev_pos], list(b".!?\n"))] + 1
    return np.sort(np.concatenate([offsets, ends]))


def _ngrams(
    data: np.ndarray, boundaries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the paragraph indices and hashes of all n-grams, for each n-gram size."""
    words = Words.of(LOWERCASE_TABLE[data], boundaries, IS_WORD_BYTE)
    paragraph_ids = segment_ids(words.offsets)
    for n in NGRAM_SIZES:
        starts = ngram_starts(words.offsets, n)
        yield paragraph_ids[starts], rolling_hashes(words.hashes, n)[starts]


def _extract_features(paragraphs: Sequence[str], vocabulary: np.ndarray) -> Features:
    return Features.of(*text_bytes(pa.array(paragraphs, pa.string())), vocabulary)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
