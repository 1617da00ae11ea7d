"""Frequent phrase mining with Toivonen's algorithm (1996), and collocation extraction.

1. Phrases that meet a lowered support threshold in a sample of the documents become *candidates*.
2. A full pass counts the candidates and their *negative border*: all non-candidate words, and the
   non-candidate phrases whose prefix and suffix (one word shorter) are both candidates.
3. A frequent phrase in the border is a *failure*, since longer frequent phrases may have been
   missed. Failures are added to the candidates, and another pass counts only the newly covered
   phrases. This repeats until there are no failures.

The border is never materialised, since it contains every pair of candidate words. Tasks detect it
while scanning the text. The candidate set (``proposal``) is broadcast as size-bounded Bloom
filters, whose false positives only add candidates. Phrases are grouped by their text, so neither
sampling nor hash collisions affect the counts.

Nearly all of the initial border is infrequent, so the first pass uses a PCY prefilter (Park, Chen
and Yu, 1995): short hashes, or *tags*, are counted beforehand, and a phrase with an infrequent tag
is never built as a string or shuffled. A tag's count is an upper bound on the count of each of its
phrases, so there are no false negatives.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.arrays import (
    LOWERCASE_TABLE,
    HASH_MULTIPLIER,
    Words,
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    mix64,
    iter_slices,
    text_bytes,
)
from tabforge.llm.bloom import BloomFilter, build_bloom_filter
from tabforge.llm.language_id import UNDETERMINED
from tabforge.operators.joins import Measured, join_lookup

log = logging.getLogger(__name__)

# Phrases never span a delimiter in PIECE_ENDS. Both delimiters and blanks end a word.
PIECE_ENDS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
IS_DELIMITER_BYTE = np.isin(np.arange(256), list(PIECE_ENDS))
IS_WORD_BYTE = ~np.isin(np.arange(256), list(PIECE_ENDS + BLANKS))

# The sample threshold is this many standard deviations below the expected sample count of a
# phrase that occurs exactly ``min_count`` times.
SAFETY_DEVIATIONS = 2
SCORE_SCALE = 1_000
RANKING_FAN_IN = 256
BUCKETS_PER_SHUFFLE_PARTITION = 3
# A tag is a bucket id followed by a code of this many bits.
CODE_BITS = 32
# Each task pre-aggregates about this many tags at a time before emitting them.
TAGS_PER_DISPATCH = 2**20
TAG_BUNDLE_SCHEMA = "bucket int, f bigint, codes array<int>"
# A bundle holds newline-separated phrases that each have a partial count of ``f``.
PHRASE_BUNDLE_SCHEMA = (
    "bucket int, lang string, is_border boolean, f bigint, phrases string"
)


@dataclass(frozen=True)
class PhraseMiner:
    """Finds phrases of up to ``max_words`` that occur at least ``min_count`` times per ``lang``.

    Texts are lowercased (A-Z only) and split into segments at ``.,;:!?`` and line breaks. A phrase
    is a word n-gram within a segment, and overlapping occurrences all count. A null language is
    treated as ``und``, a null text as empty, and duplicate rows are all counted. Texts are never
    truncated. ``doc_id`` is only used for sampling and may be null; no other column is read.
    Empty input gives an empty result.

    The remaining settings affect performance only. ``sample_share`` is the fraction of documents
    used to generate candidates. Extensions of a border failure by up to ``reach`` words also become
    candidates, which saves passes. Each Bloom filter is capped at ``filter_bytes``; beyond about
    one phrase per byte, false positives cause more and more infrequent phrases to be counted.
    """

    min_count: int = 100
    max_words: int = 5
    sample_share: float = 0.1
    reach: int = 2
    filter_bytes: int = 2**25
    seed: int = 42

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2 or not 0 <= self.sample_share <= 1:
            raise ValueError(
                "min_count must be 1 or more, max_words 2 or more, and a share 0 to 1"
            )

    def collocations(
        self, docs: DataFrame, top: int = 2_000, absorb_percent: int = 100
    ) -> DataFrame:
        """Return the ``top`` collocations per language: ``lang, rank, phrase, a, l, r, n, score``.

        A frequent phrase that occurs ``a`` times among ``n`` words, split into parts that occur
        ``l`` and ``r`` times, scores exactly floor(1000 a n / (l r)). The lowest-scoring split is
        used, with ties going to the first. A phrase is dropped if a longer frequent phrase
        containing it has at least ``absorb_percent`` percent of its count. Phrases are ranked by
        score descending, then ``a`` descending, then the phrase in byte order.
        """
        counts = self.frequent(docs)
        phrases = counts.withColumn("words", F.split("phrase", " ")).filter(
            "size(words) > 1"
        )
        scored = _min_split_scores(
            _drop_subsumed_phrases(phrases, absorb_percent), counts
        )
        return _rank_phrases(scored, top).select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score"
        )

    def frequent(self, docs: DataFrame) -> DataFrame:
        """Return every frequent word and phrase with its exact count, as ``lang, phrase, f``.

        Each language with any words also gets an empty-phrase row holding its total word count.
        """
        lang = F.ifnull(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang")
        texts = docs.select("doc_id", lang, "text")
        proposal = [self._proposing(self._sampled(texts), reach=0)]
        pass_results = []
        while True:
            pass_results.append(Measured.of(self._counted(texts, proposal)).rows)
            failures = (
                pass_results[-1]
                .filter("is_border")
                .select("lang", F.col("phrase").alias("text"))
            )
            n_failures = failures.count()
            log.info("Pass %d left %d border failures", len(pass_results), n_failures)
            if not n_failures:
                return reduce(DataFrame.union, pass_results).drop("is_border")
            hashes = _select_task_inputs(failures).mapInArrow(
                _hash_full_texts, "hash bigint"
            )
            proposal = [*proposal, self._proposing(hashes, self.reach)]

    def _sampled(self, texts: DataFrame) -> DataFrame:
        """Return the ``hash`` of each candidate phrase found in a sample of the texts.

        Phrases of ``max_words`` words are skipped because they cannot be extended.
        """
        sample_hash = F.pmod(F.xxhash64(F.lit(self.seed), "doc_id", "text"), 2**32)
        expected_count = self.sample_share * self.min_count
        stddev = math.sqrt(expected_count * (1 - self.sample_share))
        return (
            _select_task_inputs(texts.filter(sample_hash < self.sample_share * 2**32))
            .mapInArrow(
                partial(_count_hashes, self.max_words - 1), "hash bigint, f bigint"
            )
            .groupBy("hash")
            .agg(F.sum("f").alias("f"))
            .filter(F.col("f") >= expected_count - SAFETY_DEVIATIONS * stddev)
        )

    def _proposing(self, hashes: DataFrame, reach: int) -> Broadcast:
        generator = _CandidateGenerator(
            build_bloom_filter(hashes, self.filter_bytes), reach
        )
        return hashes.sparkSession.sparkContext.broadcast(generator)

    def _counted(self, texts: DataFrame, proposal: Sequence[Broadcast]) -> DataFrame:
        """Count the phrases newly covered by the latest candidate filter, keeping frequent ones.

        Phrases are shuffled in bundles, which halves the shuffle size versus one row per phrase.
        """
        n_buckets = _shuffle_partitions(texts)
        screen = self._screen(texts, proposal) if len(proposal) == 1 else None
        count = partial(_count_phrases, self.max_words, n_buckets, proposal, screen)
        phrase = F.explode(F.split("phrases", "\n")).alias("phrase")
        return (
            _select_task_inputs(texts)
            .mapInArrow(count, PHRASE_BUNDLE_SCHEMA)
            .repartitionById(n_buckets, "bucket")
            .select("bucket", "lang", "is_border", "f", phrase)
            .groupBy("bucket", "lang", "phrase")
            .agg(F.bool_or("is_border").alias("is_border"), F.sum("f").alias("f"))
            .filter((F.col("f") >= self.min_count) | (F.col("phrase") == ""))
            .drop("bucket")
        )

    def _screen(self, texts: DataFrame, proposal: Sequence[Broadcast]) -> Broadcast:
        """Broadcast a prefilter of the frequent tags among the candidates and their border."""
        n_buckets = BUCKETS_PER_SHUFFLE_PARTITION * _shuffle_partitions(texts)
        hashes = (
            _select_task_inputs(texts)
            .mapInArrow(
                partial(_count_tags, self.max_words, n_buckets, proposal),
                TAG_BUNDLE_SCHEMA,
            )
            .repartitionById(n_buckets, "bucket")
            .select("bucket", "f", F.explode("codes").alias("code"))
            .groupBy("bucket", "code")
            .agg(F.sum("f").alias("f"))
            .filter(F.col("f") >= self.min_count)
            .mapInArrow(_tag_hashes, "hash bigint")
        )
        screen = _FrequencyFilter(
            build_bloom_filter(hashes, self.filter_bytes), n_buckets
        )
        return texts.sparkSession.sparkContext.broadcast(screen)


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase with at least ``percent`` percent of their count.

    Extending a phrase never increases its count, so checking one-word extensions is sufficient.
    """
    subphrases = [
        F.array_join(F.slice("words", start, F.size("words") - 1), " ")
        for start in (1, 2)
    ]
    extension_counts = (
        phrases.filter("size(words) > 2")
        .select("lang", F.explode(F.array(*subphrases)).alias("phrase"), "f")
        .groupBy("lang", "phrase")
        .agg(F.max("f").alias("longer"))
    )
    joined = phrases.join(extension_counts.hint("merge"), ["lang", "phrase"], "left")
    return joined.filter(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("f"))
    )


def _min_split_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score every two-way split of each phrase and keep the lowest score.

    Looks up the counts of both parts, and of the empty phrase for the total word count.
    """

    def split_at(k: Column) -> Column:
        prefix = F.slice("words", 1, k)
        suffix = F.slice("words", k + 1, F.size("words"))
        return F.array(F.array_join(prefix, " "), F.array_join(suffix, " "))

    def score_split(k: Column) -> Column:
        left = F.col("counts")[2 * k - 1]
        right = F.col("counts")[2 * k]
        numerator = (
            _to_decimal(F.col("a")) * _to_decimal(F.col("counts")[0]) * SCORE_SCALE
        )
        score = F.call_function(
            "div", numerator, _to_decimal(left) * _to_decimal(right)
        )
        return F.struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    parts = F.flatten(F.transform(F.sequence(F.lit(1), F.size("words") - 1), split_at))
    parts_df = phrases.select(
        "lang",
        "phrase",
        F.col("f").alias("a"),
        F.posexplode(F.array_prepend(parts, "")).alias("place", "part"),
    )
    split_scores = F.transform(
        F.sequence(F.lit(1), F.shiftright(F.size("counts"), 1)), score_split
    )
    return (
        join_lookup(
            parts_df,
            counts.withColumnRenamed("phrase", "part"),
            ["lang", "part"],
            "inner",
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.sort_array(F.collect_list(F.struct("place", "f")))["f"].alias("counts"))
        .select(
            "*",
            F.col("counts")[0].alias("n"),
            F.inline(F.array(F.array_min(split_scores))),
        )
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19, 0)")


def _rank_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Rank the ``top`` phrases per language, pruning within hash buckets first to avoid skew."""
    salted_keys = []
    n_buckets = _shuffle_partitions(scored)
    while n_buckets > 1:
        salted_keys.append(["lang", F.pmod(F.xxhash64("phrase"), n_buckets)])
        n_buckets = math.ceil(n_buckets / RANKING_FAN_IN)
    for keys in [*salted_keys, ["lang"]]:
        window = Window.partitionBy(*keys).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        scored = scored.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )
    return scored.withColumn("rank", F.col("rank").cast("bigint"))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _select_task_inputs(texts: DataFrame) -> DataFrame:
    return texts.select("lang", F.xxhash64("lang").alias("lang_hash"), "text")


class _CandidateGenerator(NamedTuple):
    """Defines candidates: the phrases in a filter and their extensions by up to ``reach`` words."""

    phrases: BloomFilter
    reach: int


class _FrequencyFilter(NamedTuple):
    """Prefilter that accepts every frequent phrase, with few false positives."""

    frequent_tags: BloomFilter
    n_buckets: int

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self.frequent_tags.holds(mix64(_tags(hashes, self.n_buckets)))


class _Text:
    """The concatenated words of a batch of documents. Phrases are indexed by their first word."""

    def __init__(self, docs: pa.RecordBatch) -> None:
        data, byte_offsets = text_bytes(docs["text"])
        self.data = LOWERCASE_TABLE[data]
        self.words = Words.of(self.data, byte_offsets, IS_WORD_BYTE)
        self.document = segment_ids(self.words.offsets)
        self.languages = docs["lang"]
        lang_hashes = docs["lang_hash"].to_numpy().view(np.uint64)
        self.hashes = mix64(self.words.hashes ^ lang_hashes[self.document])
        # Whether each word is in the same segment as the previous word.
        self.goes_on = np.ones(len(self.hashes) + 1, bool)
        self.goes_on[
            np.searchsorted(self.words.starts, np.flatnonzero(IS_DELIMITER_BYTE[data]))
        ] = False
        self.goes_on[self.words.offsets] = False

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Text"]:
        return (
            cls(batch[rows]) for batch in batches for rows in iter_slices(batch["text"])
        )

    def phrase_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        combined = self.hashes[starts]
        for offset in range(1, length):
            combined = combined * HASH_MULTIPLIER + self.hashes[starts + offset]
        return mix64(combined)

    def word_texts(self) -> pa.Array:
        offsets = sizes_to_offsets(self.words.ends - self.words.starts)
        buffers = map(pa.py_buffer, (offsets, self.data[IS_WORD_BYTE[self.data]]))
        return pa.LargeStringArray.from_buffers(len(self.hashes), *buffers).cast(
            pa.string()
        )

    def to_count(
        self, proposal: Sequence[_CandidateGenerator], max_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(starts, is_border)`` for the phrases newly covered by the last filter.

        One pair is yielded per phrase length, starting at 1. A phrase's extension budget is 0 if
        it is not a candidate, and otherwise 1 plus the number of words it may be extended by.
        Row 0 of ``budget`` excludes the last filter, and row 1 includes all filters.
        """
        starts = np.arange(len(self.hashes))
        budget = np.zeros((2, len(starts)), np.int16)
        was_counted = np.full(len(starts), len(proposal) > 1)
        for length in range(1, max_words):
            hashes = self.phrase_hashes(starts, length)
            for phrases, reach in proposal:
                rows = budget[1:] if phrases is proposal[-1].phrases else budget
                np.maximum(rows, phrases.holds(hashes) * np.int16(1 + reach), out=rows)
            budget[0] *= was_counted
            yield starts[~was_counted], budget[1, ~was_counted] == 0

            has_next = (np.diff(starts) == 1) & self.goes_on[starts[1:]]
            both_candidates = np.minimum(budget[:, :-1], budget[:, 1:]) > 0
            extendable = np.flatnonzero(has_next & both_candidates[1])
            starts = starts[extendable]
            was_counted = both_candidates[0, extendable]
            budget = np.maximum(budget[:, extendable], budget[:, extendable + 1]) - 1
        yield starts[~was_counted], np.zeros(np.count_nonzero(~was_counted), bool)


def _count_hashes(
    max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for text in _Text.each(batches):
        starts = np.arange(len(text.hashes))
        for length in range(1, max_words + 1):
            hashes, counts = np.unique(
                text.phrase_hashes(starts, length), return_counts=True
            )
            yield pa.record_batch({"hash": hashes.view(np.int64), "f": counts})
            starts = starts[text.goes_on[starts + length]]


def _hash_full_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each text as a single phrase."""
    for text in _Text.each(batches):
        starts = text.words.offsets[:-1]
        lengths = np.diff(text.words.offsets)
        for length in np.unique(lengths):
            hashes = text.phrase_hashes(starts[lengths == length], length)
            yield pa.record_batch({"hash": hashes.view(np.int64)})


def _tags(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return hashes % (n_buckets << CODE_BITS)


def _count_tags(
    max_words: int,
    n_buckets: int,
    proposal: Sequence[Broadcast],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filters = [broadcast.value for broadcast in proposal]
    tag_arrays = (
        _tags(text.phrase_hashes(starts, length), n_buckets)
        for text in _Text.each(batches)
        for length, (starts, _) in enumerate(text.to_count(filters, max_words), start=1)
    )
    for tag_batch in _coalesce_arrays(tag_arrays, TAGS_PER_DISPATCH):
        tags, counts = np.unique(tag_batch, return_counts=True)
        keys = counts * n_buckets + (tags >> CODE_BITS).view(np.int64)
        order = keys.argsort(kind="stable")
        run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        count, bucket = np.divmod(keys[order[run_starts]], n_buckets)
        codes = to_list_array(
            np.append(run_starts, len(order)), tags[order].astype(np.int32)
        )
        yield pa.record_batch(
            [bucket.astype(np.int32), count, codes], ["bucket", "f", "codes"]
        )


def _coalesce_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays until they reach ``size``. Never yields an empty array."""
    buffer, length = [], 0
    for array in arrays:
        buffer.append(array)
        length += len(array)
        if length >= size:
            yield np.concatenate(buffer)
            buffer, length = [], 0
    if length:
        yield np.concatenate(buffer)


def _tag_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket, code = (
            batch[name].to_numpy().view(np.uint32) for name in ("bucket", "code")
        )
        tags = bucket.astype(np.uint64) << CODE_BITS | code
        yield pa.record_batch({"hash": mix64(tags).view(np.int64)})


def _count_phrases(
    max_words: int,
    n_buckets: int,
    proposal: Sequence[Broadcast],
    screen: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filters = [broadcast.value for broadcast in proposal]
    for text in _Text.each(batches):
        words = text.word_texts()
        languages = text.languages.dictionary_encode()
        word_lang_ids = languages.indices.to_numpy()[text.document]
        if len(filters) == 1:
            unique_ids, n_words = np.unique(word_lang_ids, return_counts=True)
            zeros = np.zeros_like(unique_ids)
            empty = pa.repeat("", len(unique_ids))
            yield _bundles(
                empty,
                languages.dictionary,
                np.stack([zeros, unique_ids, zeros, n_words]),
            )
        for length, (starts, is_border) in enumerate(
            text.to_count(filters, max_words), start=1
        ):
            hashes = text.phrase_hashes(starts, length)
            if screen:
                matches = np.flatnonzero(screen.value.passes(hashes))
                starts = starts[matches]
                is_border = is_border[matches]
                hashes = hashes[matches]
            tokens = words.take((starts[:, None] + np.arange(length)).ravel())
            phrases = pc.binary_join(
                to_list_array(length * np.arange(len(starts) + 1), tokens), " "
            )
            # Sort by hash to group equal phrases, then compare text so collisions are not merged.
            order = hashes.argsort()
            phrases = phrases.take(order)
            lang_ids = word_lang_ids[starts[order]]
            is_start = np.diff(lang_ids, prepend=-1) != 0
            is_start[1:] |= pc.not_equal(phrases[1:], phrases[:-1]).to_numpy(
                zero_copy_only=False
            )
            run_starts = np.flatnonzero(is_start)
            buckets = (hashes[order[run_starts]] % n_buckets).astype(int)
            counts = np.diff(run_starts, append=len(order))
            keys = np.stack(
                [buckets, lang_ids[run_starts], is_border[order[run_starts]], counts]
            )
            yield _bundles(phrases.take(run_starts), languages.dictionary, keys)


def _bundles(
    phrases: pa.Array, languages: pa.Array, keys: np.ndarray
) -> pa.RecordBatch:
    """Pack phrases with the same bucket, language id, border flag and count into one row."""
    flat_keys = np.ravel_multi_index(keys, keys.max(axis=1, initial=0) + 1)
    order = flat_keys.argsort()
    run_starts = np.flatnonzero(np.diff(flat_keys[order], prepend=-1))
    lines = pc.binary_join(
        to_list_array(np.append(run_starts, len(order)), phrases.take(order)), "\n"
    )
    bucket, lang_ids, is_border, count = keys[:, order[run_starts]]
    columns = [
        bucket.astype(np.int32),
        languages.take(lang_ids),
        is_border > 0,
        count,
        lines,
    ]
    return pa.record_batch(columns, ["bucket", "lang", "is_border", "f", "phrases"])
