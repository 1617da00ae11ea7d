"""Reproducible train/test splits and nested samples with exact sizes.

Rows are ordered by a token, the MD5 hash of ``<seed>:<key>``, so membership depends only on the
keys, which must be unique and non-null. Applying that order does not require a sort. Two passes
over the keys find the cutoff for each split, and rows are then assigned by comparing their token
with that cutoff.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabforge.functions.columns import any_of, col, cols, flag, nan_to_null, quoted
from tabforge.operators.joins import join_lookup
from tabforge.operators.ordering import with_rank
from tabforge.operators.relational import filter_equals
from tabforge.operators.windows import apply_window
from tabforge.runtime import checkpoint, create_small_df

SPLIT_COL = "split"
TRAIN = "train"
TEST = "test"

Seed = int | str

PREFIX_STEP = 2
TOKEN_LENGTH = 32
TOKEN_UPPER_BOUND = "g"
# Collect full tokens to the driver once at most this many cutoff candidates remain.
MAX_LISTED_TOKENS = 20_000
# Above this many classes, quotas and ranks are computed on the executors.
MAX_INLINE_CLASSES = 64

# Sentinel class that matches all rows.
ALL = ...

_PrefixCounts = Mapping[Hashable, Sequence[tuple[str, int]]]


class Holdout(NamedTuple):
    """A train/test assignment expression (``part``) and the row counts per split and class."""

    part: Column
    sizes: Mapping[str, Mapping[Hashable, int]]


def shuffle_token(key: str, seed: Seed) -> Column:
    """Return a lowercase hex digest that defines a reproducible random row order."""
    key_str = F.coalesce(
        col(key).cast("string"), F.raise_error(f"the key {key} holds a null")
    )
    return F.md5(F.concat(F.lit(f"{seed}:"), key_str))


def split_random(
    df: DataFrame, key: str, test_size: float = 0.3, seed: Seed = 42
) -> DataFrame:
    """Add ``split``: ``test`` for the lowest ``ceil(n * test_size)`` tokens, else ``train``."""
    return df.withColumn(SPLIT_COL, random_holdout(df, key, test_size, seed).part)


def random_holdout(
    df: DataFrame, key: str, test_size: float = 0.3, seed: Seed = 42
) -> Holdout:
    """Return the holdout for :func:`split_random`, with all rows counted under class ``ALL``."""
    return _Tokens.of(df, shuffle_token(key, seed), F.lit(0)).holdouts(test_size)[1]


def holdouts(
    df: DataFrame,
    key: str,
    label: str,
    n_classes: int,
    test_size: float = 0.3,
    seed: Seed = 42,
) -> tuple[Holdout, Holdout]:
    """Compute stratified and random holdouts for up to ``n_classes`` classes in shared passes."""
    tokens = _Tokens.of(
        df, shuffle_token(key, seed), nan_to_null(df.schema[label]), n_classes
    )
    if len(tokens.sizes) > n_classes:
        raise ValueError(f"{label} has over {n_classes} classes")
    return tokens.holdouts(test_size)


def holdouts_per_sample(
    df: DataFrame,
    key: str,
    group: str,
    samples: Sequence[Collection[int]],
    label: str | None = None,
    test_size: float = 0.3,
    seed: Seed = 42,
) -> list[Holdout]:
    """Split each sample as if it were processed alone, sharing the same two passes over ``df``.

    Each sample is defined by a collection of ``group`` values, so samples may overlap. With a
    ``label`` of up to ``MAX_INLINE_CLASSES`` classes, splits are stratified. Otherwise they are
    random, and all rows are counted under class 0. Rows outside a sample are not in its test set.
    """
    groups = sorted(set().union(*samples))
    value = F.lit(0) if label is None else nan_to_null(df.schema[label])
    stratum = F.struct(col(group).alias("group"), value.alias("value"))
    sampled_df = df.filter(col(group).isin(groups))
    max_strata = len(groups) * MAX_INLINE_CLASSES
    tokens = _Tokens.of(sampled_df, shuffle_token(key, seed), stratum, max_strata)
    stratum_sizes = tokens.sizes
    if len({stratum_key.value for stratum_key in stratum_sizes}) > MAX_INLINE_CLASSES:
        raise ValueError(f"{label} has over {MAX_INLINE_CLASSES} classes")

    sizes = {frozenset(sample): Counter() for sample in samples}
    quotas = {}
    for sample, class_counts in sizes.items():
        for stratum_key, size in stratum_sizes.items():
            if stratum_key.group in sample:
                class_counts[stratum_key.value] += size
        quotas[sample] = _allocate_quotas(
            class_counts, _test_row_count(class_counts.total(), test_size)
        )
    targets = {
        _SampleClass(sample, c): quota
        for sample in quotas
        for c, quota in quotas[sample].items()
    }
    cutoffs = dict(zip(targets, tokens.cuts(list(targets.items()))))

    def make_holdout(sample: frozenset[int]) -> Holdout:
        is_test = tokens.below(
            {c: cutoff for c, cutoff in cutoffs.items() if c.groups == sample}
        )
        return _build_holdout(is_test, sizes[sample], quotas[sample])

    return [make_holdout(frozenset(sample)) for sample in samples]


def split_stratified(
    df: DataFrame, key: str, label: str, test_size: float = 0.3, seed: Seed = 42
) -> DataFrame:
    """Like :func:`split_random`, but allocate test rows in proportion to class size.

    Quotas use the largest remainder method, with ties going to the lowest class. Rows with a
    missing label form their own class, which sorts first.
    """
    token = shuffle_token(key, seed)
    stratum = nan_to_null(df.schema[label])
    tokens = _Tokens.of(df, token, stratum, MAX_INLINE_CLASSES)
    if len(tokens.sizes) > MAX_INLINE_CLASSES:
        return _split_many_classes(df, token, stratum, test_size)
    return df.withColumn(SPLIT_COL, tokens.holdouts(test_size)[0].part)


def stratified_sizes(
    df: DataFrame, key: str, label: str, test_size: float = 0.3
) -> DataFrame:
    """Return the ``n_rows`` per class and split that :func:`split_stratified` would produce.

    With few classes, sizes are derived from the class counts without assigning any rows.
    """
    stratum = nan_to_null(df.schema[label]).alias(label)
    sizes = dict(df.groupBy(stratum).count().take(MAX_INLINE_CLASSES + 1))
    if len(sizes) > MAX_INLINE_CLASSES:
        split_df = split_stratified(df, key, label, test_size)
        return split_df.groupBy(stratum, SPLIT_COL).agg(F.count("*").alias("n_rows"))
    quotas = _allocate_quotas(sizes, _test_row_count(sum(sizes.values()), test_size))
    rows = [(value, TEST, quota) for value, quota in quotas.items()]
    rows += [(value, TRAIN, sizes[value] - quota) for value, quota in quotas.items()]
    schema = (
        f"{quoted(label)} {dict(df.dtypes)[label]}, {SPLIT_COL} string, n_rows bigint"
    )
    return create_small_df(df.sparkSession, [row for row in rows if row[-1]], schema)


def with_nested_samples(
    df: DataFrame, key: str, name: str, steps: int = 10, seed: Seed = 42
) -> DataFrame:
    """Add the 1-based index of the smallest nested sample that contains each row.

    Sample k of ``steps`` is the first ``floor(n * k / steps)`` rows in token order, so it consists
    of exactly the rows with index k or lower.
    """
    token = shuffle_token(key, seed)
    tokens = _Tokens.of(df, token, F.lit(0))
    cutoffs = tokens.cuts([(ALL, tokens.total * k // steps) for k in range(1, steps)])
    first_sample = sum(
        (flag(F.col("_token") >= cutoff) for cutoff in cutoffs), F.lit(1)
    )
    return df.withColumn("_token", token).withColumn(name, first_sample).drop("_token")


def with_folds(
    df: DataFrame, key: str, label: str, name: str, n_folds: int = 5, seed: Seed = 42
) -> DataFrame:
    """Assign rows round-robin to 1-based stratified folds, ordered by class and then by token."""
    tokens_df = df.withColumn("_token", shuffle_token(key, seed))
    ranked_df = with_rank(tokens_df, [label, "_token"], name, start=0).drop("_token")
    return ranked_df.withColumn(name, (col(name) % n_folds + 1).cast("int"))


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return filter_equals(df, SPLIT_COL, TRAIN)


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return filter_equals(df, SPLIT_COL, TEST)


@dataclass(frozen=True)
class _SampleClass:
    """A class within one sample, spanning several ``(group, value)`` strata."""

    groups: frozenset[int]
    value: Hashable


@dataclass
class _CutoffSearch:
    """State of a prefix search for a cutoff with a target number of a class's tokens below it.

    ``undecided`` is the number of tokens that start with ``prefix``, and ``ahead`` is how many of
    those must fall below the cutoff.
    """

    stratum: Hashable
    ahead: int
    prefix: str = ""
    undecided: int = 0

    def narrow(self, counts: _PrefixCounts) -> None:
        """Narrow the search to the longer prefix that contains the cutoff."""
        for prefix, size in _get_prefix_counts(counts, self.stratum):
            if not prefix.startswith(self.prefix):
                continue
            if self.ahead < size:
                self.prefix, self.undecided = prefix, size
                return
            self.ahead -= size
        self.prefix, self.ahead = self.prefix + TOKEN_UPPER_BOUND, 0

    def covers(self) -> Column:
        """Return a predicate matching the remaining candidate tokens."""
        return _in_class(F.col("stratum"), self.stratum) & F.col("token").startswith(
            self.prefix
        )


@dataclass(frozen=True)
class _Tokens:
    """A table's tokens with their counts per class and prefix."""

    table: DataFrame
    token: Column
    stratum: Column
    counts: _PrefixCounts

    @classmethod
    def of(
        cls, df: DataFrame, token: Column, stratum: Column, max_classes: int = 1
    ) -> "_Tokens":
        """Collect prefix counts, which are complete unless they show over ``max_classes`` classes."""
        tokens_df = df.select(stratum.alias("stratum"), token.alias("token"))
        counts = _count_prefixes(tokens_df, PREFIX_STEP).take(
            max_classes * 16**PREFIX_STEP + 1
        )
        return cls(tokens_df, token, stratum, _group_counts_by_stratum(counts))

    @property
    def sizes(self) -> dict[Hashable, int]:
        return {
            c: sum(n for _, n in counts)
            for c, counts in self.counts.items()
            if c is not ALL
        }

    @property
    def total(self) -> int:
        return sum(self.sizes.values())

    def holdouts(self, test_size: float) -> tuple[Holdout, Holdout]:
        """Return the stratified holdout and the random holdout."""
        n_test = _test_row_count(self.total, test_size)
        quotas = {**_allocate_quotas(self.sizes, n_test), ALL: n_test}
        cutoffs = dict(zip(quotas, self.cuts(list(quotas.items()))))

        def make_holdout(sizes: Mapping[Hashable, int]) -> Holdout:
            return _build_holdout(
                self.below({c: cutoffs[c] for c in sizes}), sizes, quotas
            )

        return make_holdout(self.sizes), make_holdout({ALL: self.total})

    def below(self, cutoffs: Mapping[Hashable, str]) -> Column:
        """Return a predicate for rows in a given class whose token is below that class's cutoff."""
        return any_of(
            _in_class(self.stratum, c) & (self.token < cutoff)
            for c, cutoff in cutoffs.items()
        )

    def cuts(self, targets: Sequence[tuple[Hashable, int]]) -> list[str]:
        """For each ``(class, n)``, find a cutoff with exactly n of the class's tokens below it."""
        searches = [_CutoffSearch(stratum, quota) for stratum, quota in targets]
        candidates_df = self.table
        counts = self.counts
        length = PREFIX_STEP
        while True:
            for search in searches:
                if search.ahead:
                    search.narrow(counts)
            pending = [search for search in searches if search.ahead]
            if not pending:
                return [search.prefix for search in searches]
            if length == TOKEN_LENGTH:
                raise ValueError("rows that share a key cannot be split exactly")
            candidates_df = candidates_df.filter(
                any_of(search.covers() for search in pending)
            )
            if sum(search.undecided for search in pending) <= MAX_LISTED_TOKENS:
                length = TOKEN_LENGTH
            else:
                candidates_df = checkpoint(candidates_df)
                length = length + PREFIX_STEP
            counts = _group_counts_by_stratum(
                _count_prefixes(candidates_df, length).collect()
            )


def _count_prefixes(tokens_df: DataFrame, length: int) -> DataFrame:
    return tokens_df.groupBy("stratum", F.substring("token", 1, length)).count()


def _group_counts_by_stratum(rows: Sequence[Row]) -> _PrefixCounts:
    counts = defaultdict(Counter)
    for stratum, prefix, size in rows:
        counts[stratum][prefix] += size
        counts[ALL][prefix] += size
    return {stratum: sorted(prefixes.items()) for stratum, prefixes in counts.items()}


def _get_prefix_counts(
    counts: _PrefixCounts, stratum: Hashable
) -> Sequence[tuple[str, int]]:
    if not isinstance(stratum, _SampleClass):
        return counts[stratum]
    merged = Counter()
    for group in stratum.groups:
        merged.update(dict(counts.get((group, stratum.value), ())))
    return sorted(merged.items())


def _in_class(stratum: Column, value: Hashable) -> Column:
    if isinstance(value, _SampleClass):
        in_sample = stratum["group"].isin(sorted(value.groups))
        return in_sample & stratum["value"].eqNullSafe(value.value)
    return F.lit(True) if value is ALL else stratum.eqNullSafe(value)


def _build_holdout(
    is_test: Column, sizes: Mapping[Hashable, int], quotas: Mapping[Hashable, int]
) -> Holdout:
    train_sizes = {c: sizes[c] - quotas[c] for c in sizes}
    test_sizes = {c: quotas[c] for c in sizes}
    return Holdout(_part(is_test), {TRAIN: train_sizes, TEST: test_sizes})


def _test_row_count(rows: int, test_size: float) -> int:
    if not 0 <= test_size <= 1:
        raise ValueError("test_size must lie between 0 and 1")
    # Use exact arithmetic: in floating point, 0.07 * 100 is slightly more than 7.
    return math.ceil(rows * Fraction(str(test_size)))


def _allocate_quotas(sizes: Mapping[Hashable, int], n_test: int) -> dict[Hashable, int]:
    total = sum(sizes.values())
    quotas = {stratum: n_test * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda s: (-(n_test * sizes[s] % total), s is not None, s)
    )
    for stratum in by_remainder[: n_test - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _split_many_classes(
    df: DataFrame, token: Column, stratum: Column, test_size: float
) -> DataFrame:
    """Compute the same stratified split for any number of classes, at the cost of a sort."""
    tokens_df = df.withColumns({"_stratum": stratum, "_token": token})
    counts_df = checkpoint(tokens_df.groupBy("_stratum").count())
    total = counts_df.agg(F.sum("count")).first()[0]
    n_test = _test_row_count(total, test_size)
    numerator = f"CAST(count AS DECIMAL(19, 0)) * {n_test}"
    base_quotas_df = counts_df.selectExpr(
        "_stratum",
        f"{numerator} DIV {total} AS whole",
        f"{numerator} % {total} AS remainder",
    )
    n_unallocated = n_test - base_quotas_df.agg(F.sum("whole")).first()[0]
    quotas_df = with_rank(
        base_quotas_df, [F.desc("remainder"), "_stratum"], "claim_no"
    ).select(
        "_stratum",
        (F.col("whole") + flag(F.col("claim_no") <= n_unallocated)).alias("_quota"),
    )
    ranked_df = apply_window(
        join_lookup(tokens_df, quotas_df, ["_stratum"]),
        by=["_stratum"],
        order=["_token"],
        calculate=lambda groups: groups.with_running_totals({"_rows": F.lit(1)}),
        sized_like=tokens_df,
    )
    split_df = ranked_df.withColumn(
        SPLIT_COL, _part(F.col("_rows_so_far") <= F.col("_quota"))
    )
    return split_df.select(*cols(dict.fromkeys([*df.columns, SPLIT_COL])))


def _part(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)
