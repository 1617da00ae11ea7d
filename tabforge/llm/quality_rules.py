"""Filter documents by similarity to a trusted subset, using hashed n-gram likelihood ratios.

Unigrams and bigrams are hashed into buckets. A single pass computes bucket counts for the full
corpus and its trusted subset, giving two multinomial distributions (Xie et al. 2023). A document's
score is its log-likelihood ratio under the two, normalised by its n-gram count. Everything runs as
built-in Spark expressions, and only the bucket counts are shuffled.

Hashing is the most expensive step inside Spark's array functions, so each word is hashed once, to
64 bits. Bigram and window hashes are derived from the word hashes with shifts and XOR.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import col
from tabforge.llm.documents import (
    WORD_PATTERN,
    bind,
    compute_once,
    with_struct_fields,
    words,
)
from tabforge.stages import PortableStage, Stage

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
# Each word hash is split into three independent bit fields of this width.
MAX_BUCKET_BITS = 21
# Fixed-point scale: log ratios are stored as integers so that sums are exact in any order.
STEPS_PER_NAT = 10_000


@dataclass(eq=False)
class QualityRulesModel(PortableStage):
    """Fitted quality filter with per-bucket log ratios and a minimum score threshold.

    ``transform`` appends these columns, replacing any with the same names:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by five-word windows that occur more than once in the text;
    - ``base_failed``: fewer than ten words, or more than 20% of words in repeated windows;
    - ``kept``: not ``base_failed``, and the score is at least ``min_score``;
    - ``log_ratio``: the score, in nats per n-gram.

    Each row is scored independently on its full text, so duplicate rows get the same result. Null
    or empty text gets zero counts and a zero score, and is not kept.
    """

    log_ratios: Sequence[int]
    min_score: float

    def keeps(self) -> Column:
        """Return a filter predicate equivalent to the ``kept`` column."""
        return bind(
            _hash_words(words("text")),
            lambda hashes: (self._score(hashes) >= self.min_score)
            & ~_fails_base_rules(F.size(hashes), _count_repeated_words(hashes)),
        )

    def _transform(self, docs: DataFrame) -> DataFrame:
        text = F.coalesce("text", F.lit(""))
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        n_dup_lines = bind(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        )

        def compute_metrics(tokens: Column, hashes: Column) -> Column:
            counts = {
                "n_words": F.size(tokens),
                "word_chars": F.length(F.array_join(tokens, "")),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
                "n_dup_lines": n_dup_lines,
                "n_repeat_words": _count_repeated_words(hashes),
            }
            count_cols = [
                count.cast("bigint").alias(name) for name, count in counts.items()
            ]
            return F.struct(*count_cols, self._score(hashes).alias("log_ratio"))

        def add_quality_flags(metrics: Column) -> Column:
            failed = _fails_base_rules(metrics["n_words"], metrics["n_repeat_words"])
            return (
                metrics.dropFields("log_ratio")
                .withField("base_failed", failed)
                .withField("kept", ~failed & (metrics["log_ratio"] >= self.min_score))
                .withField("log_ratio", metrics["log_ratio"])
            )

        metrics = bind(
            words("text"),
            lambda arr: bind(_hash_words(arr), lambda h: compute_metrics(arr, h)),
        )
        return with_struct_fields(docs, bind(metrics, add_quality_flags))

    def _score(self, hashes: Column) -> Column:
        # Spark constant-folds this into one array; a literal per bucket would overload the planner.
        ratios = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<bigint>"
        )

        def score_ngrams(word_hash: Column, prev_hash: Column) -> Column:
            unigram_bucket, bigram_bucket = _ngram_buckets(
                word_hash, prev_hash, len(self.log_ratios)
            )
            return ratios[unigram_bucket] + ratios[bigram_bucket]

        total = _total(F.zip_with(hashes, _lag_hashes(hashes), score_ngrams))
        return total / (2.0 * STEPS_PER_NAT * F.greatest(F.size(hashes), F.lit(1)))


@dataclass(eq=False)
class QualityRules(Stage):
    """Fit likelihood ratios on a corpus whose ``trusted`` column flags the target documents.

    A bucket's ratio compares its observed trusted count with the expected count for a corpus
    sample of the same size. ``prior`` is added to both to smooth rare buckets. Typical trusted
    text scores about zero, and the default ``min_score`` drops text whose n-grams are on average
    about 14% less likely in the trusted subset than in the corpus. A null flag means untrusted.
    With no trusted words (e.g. an empty table), all scores are zero and only the base rules apply.
    """

    trusted: str = "trusted"
    bucket_bits: int = 16
    prior: float = 5.0
    min_score: float = -0.15

    def _fit(self, docs: DataFrame) -> QualityRulesModel:
        if not 0 < self.bucket_bits <= MAX_BUCKET_BITS:
            raise ValueError(f"bucket_bits must be between 1 and {MAX_BUCKET_BITS}")
        n_buckets = 2**self.bucket_bits
        hashed = docs.select(
            col(self.trusted).alias("trusted"),
            compute_once(_hash_words(words("text"))).alias("word"),
        )
        bigrams = F.arrays_zip("word", _lag_hashes(F.col("word")).alias("previous"))
        buckets = F.array(*_ngram_buckets(F.col("word"), F.col("previous"), n_buckets))
        counts = (
            hashed.select("trusted", F.inline(bigrams))
            .select("trusted", F.explode(buckets).alias("bucket"))
            .groupBy("bucket")
            .agg(F.count("*").alias("raw"), F.count_if("trusted").alias("target"))
        )
        global_window = Window.partitionBy()
        trusted_fraction = F.sum("target").over(global_window) / F.sum("raw").over(
            global_window
        )
        ratio = (F.col("target") + self.prior) / (
            F.col("raw") * trusted_fraction + self.prior
        )
        weights = dict(
            counts.select("bucket", F.round(F.log(ratio) * STEPS_PER_NAT)).collect()
        )
        log_ratios = [int(weights.get(bucket, 0)) for bucket in range(n_buckets)]
        return QualityRulesModel(log_ratios, self.min_score)


def _hash_words(tokens: Column) -> Column:
    return F.transform(tokens, lambda word: F.xxhash64(word))


def _lag_hashes(hashes: Column) -> Column:
    """Return the previous hash at each position, with zero at the first."""
    return F.slice(
        F.concat(F.array(F.lit(0).cast("bigint")), hashes), 1, F.size(hashes)
    )


def _ngram_buckets(
    word_hash: Column, prev_hash: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return the bucket indices of a word and of the bigram ending at that word."""
    bigram_hash = F.shiftright(word_hash, MAX_BUCKET_BITS).bitwiseXOR(
        F.shiftright(prev_hash, 2 * MAX_BUCKET_BITS)
    )
    return word_hash.bitwiseAND(n_buckets - 1), bigram_hash.bitwiseAND(n_buckets - 1)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    too_repetitive = 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words.cast("bigint")
    return (n_words < MIN_WORDS) | too_repetitive


def _window_hashes(hashes: Column, width: int) -> Column:
    """Hash each window of ``width`` words by recursively doubling or incrementing the width."""

    def combine_hashes(left: Column, left_width: int, right: Column) -> Column:
        n_windows = F.greatest(F.size(hashes) - width + 1, F.lit(0))
        return F.zip_with(
            F.slice(left, 1, n_windows),
            F.slice(right, left_width + 1, n_windows),
            lambda x, y: F.shiftleft(x, width - left_width).bitwiseXOR(y),
        )

    if width == 1:
        return hashes
    if width % 2:
        return combine_hashes(_window_hashes(hashes, width - 1), width - 1, hashes)
    return bind(
        _window_hashes(hashes, width // 2), lambda h: combine_hashes(h, width // 2, h)
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated windows, skipping the sort if all windows are unique."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            preceding = F.get(sorted_windows, i - 1)
            following = F.get(sorted_windows, i + 1)
            return (window["hash"] == preceding["hash"]) | (
                window["hash"] == following["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return _total(F.transform(starts, count_new_words))

    def count_repeats(windows: Column) -> Column:
        indexed = F.transform(
            windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        n_repeated = bind(
            bind(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(windows)) == F.size(windows), 0
        ).otherwise(n_repeated)

    return bind(_window_hashes(hashes, REPEAT_WINDOW), count_repeats)
