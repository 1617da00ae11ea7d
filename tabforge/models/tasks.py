"""Supervised learning tasks: the valid rows of a DataFrame, split into training and test sets."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import col, cols
from tabforge.operators.profiling import class_balance
from tabforge.operators.relational import drop_missing
from tabforge.operators.scaling import StandardScaler
from tabforge.operators.splits import (
    SPLIT_COL,
    TEST,
    TRAIN,
    held_out_rows,
    holdouts,
    random_holdout,
    train_rows,
)
from tabforge.runtime import checkpoint, create_small_df
from tabforge.sources.schemas import require_columns


@dataclass(frozen=True)
class Task:
    """A dataset with a unique key, numeric features, a label and a ``split``, plus split counts."""

    rows: DataFrame
    key: str
    features: Sequence[str]
    label: str
    counts: Mapping[str, Mapping[Hashable, int]]

    @classmethod
    def regression(
        cls, df: DataFrame, key: str, features: Sequence[str], label: str
    ) -> "Task":
        """Create a regression task from rows with finite features and label, holding out 30%."""
        complete_df = _select_complete_rows(df, key, features, label)
        split, counts = random_holdout(complete_df, key)
        return cls(
            complete_df.withColumn(SPLIT_COL, split), key, features, label, counts
        )

    @classmethod
    def classification(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        classes: Sequence = (0, 1),
    ) -> "Task":
        """Create a classification task with a stratified 30% holdout.

        Only rows with finite features and a label in ``classes`` are kept.
        """
        complete_df = _select_complete_rows(df, key, features, label).filter(
            col(label).isin(list(classes))
        )
        (split, counts), _ = holdouts(complete_df, key, label, len(classes))
        return cls(
            complete_df.withColumn(SPLIT_COL, split), key, features, label, counts
        )

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return train_rows(self.rows)

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return held_out_rows(self.rows)

    def sizes(self) -> dict[str, Column]:
        """Return ``n_train`` and ``n_test`` as literal columns for a results table."""
        totals = {split: sum(self.counts[split].values()) for split in (TRAIN, TEST)}
        return {
            f"n_{split}": F.lit(total).cast("bigint") for split, total in totals.items()
        }

    def class_balance(self) -> DataFrame:
        """Return a classification task's class counts and percentages, overall and per split."""
        sizes = [
            (c, split, n)
            for split, by_class in self.counts.items()
            for c, n in by_class.items()
            if n
        ]
        schema = f"label {dict(self.rows.dtypes)[self.label]}, part string, n bigint"
        counts_df = create_small_df(self.rows.sparkSession, sizes, schema)
        return class_balance(counts_df, "label", "part", rows=F.col("n"))

    def stored(self) -> "Task":
        """Return a checkpointed copy, so later passes don't rescan the source or rehash keys."""
        return replace(self, rows=checkpoint(self.rows))

    def standardised(self) -> "Task":
        """Return a copy using ``<feature>_scaled`` columns, fitted on the training set only."""
        scaler = StandardScaler(self.features, suffix="_scaled").fit(self.train)
        return replace(self, rows=scaler.transform(self.rows), features=scaler.outputs)


def _select_complete_rows(
    df: DataFrame, key: str, features: Sequence[str], label: str
) -> DataFrame:
    required_cols = list(dict.fromkeys([key, *features, label]))
    require_columns(df, required_cols)
    return drop_missing(df.select(*cols(required_cols)), [*features, label])
