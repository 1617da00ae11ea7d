"""Classification metrics: accuracy, precision, recall and F1.

All metrics derive from counts of (actual, predicted) class pairs. Rows where either is null are
skipped, a group's classes are those seen in either column, and 0/0 is treated as 0. For
pre-aggregated input, ``rows`` names the column that holds the row counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import col, cols, explode_records

SCORES = ("precision_score", "recall_score", "f1_score")


def accuracy(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count ``n`` and the fraction of correct predictions."""
    n_correct = F.count_if(col(label) == col(prediction))
    return (
        _drop_null_pairs(df, label, prediction)
        .groupBy(*cols(by))
        .agg(
            F.count("*").alias("n"),
            F.try_divide(n_correct, F.count("*")).alias("accuracy"),
        )
    )


def pair_counts(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    rows: str | None = None,
) -> DataFrame:
    """Return the count ``n`` of each observed (actual, predicted) class pair."""
    pairs = _drop_null_pairs(df, label, prediction).groupBy(
        *cols([*by, label, prediction])
    )
    return pairs.agg((F.sum(col(rows)) if rows else F.count("*")).alias("n"))


def confusion_matrix(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    rows: str | None = None,
) -> DataFrame:
    """Return :func:`pair_counts` with each group's unobserved class pairs filled with zero.

    The grid is built from the distinct classes rather than the input rows. Its size is quadratic
    in the number of classes, so prefer :func:`pair_counts` for high-cardinality labels.
    """
    # A struct makes the join key null-safe, and the constant provides a key when ``by`` is empty.
    group_key = F.struct(F.lit(0).alias("_all"), *cols(by)).alias("group")
    counts = pair_counts(df, label, prediction, by, rows).select(
        group_key, col(label).alias("actual"), col(prediction).alias("predicted"), "n"
    )
    classes = counts.select(
        "group", F.explode(F.array("actual", "predicted"))
    ).distinct()
    grid = classes.toDF("group", "actual").join(
        classes.toDF("group", "predicted"), "group"
    )
    cells = grid.withColumn("n", F.lit(0)).unionByName(counts)
    return (
        cells.groupBy("group", "actual", "predicted")
        .agg(F.sum("n").alias("n"))
        .select(
            "group.*",
            F.col("actual").alias(label),
            F.col("predicted").alias(prediction),
            "n",
        )
        .drop("_all")
    )


def class_scores(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    rows: str | None = None,
) -> DataFrame:
    """Compute precision, recall, F1, ``support`` and ``hits`` (true positives) per ``class``."""
    n, zero = F.col("n"), F.lit(0).cast("bigint")
    tp = F.when(col(label) == col(prediction), n).otherwise(zero)
    class_counts = explode_records(
        [
            {"class": col(label), "support": n, "predicted": zero, "hits": tp},
            {"class": col(prediction), "support": zero, "predicted": n, "hits": zero},
        ]
    )
    tp = F.sum("hits")
    support = F.sum("support")
    n_predicted = F.sum("predicted")
    return (
        pair_counts(df, label, prediction, by, rows)
        .select(*cols(by), class_counts)
        .groupBy(*cols(by), "class")
        .agg(
            share(tp, n_predicted).alias("precision_score"),
            share(tp, support).alias("recall_score"),
            share(2 * tp, support + n_predicted).alias("f1_score"),
            support.alias("support"),
            tp.alias("hits"),
        )
    )


def weighted_scores(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    rows: str | None = None,
) -> DataFrame:
    """Compute the row count ``n``, accuracy, and support-weighted precision, recall and F1."""
    # Support-weighted recall equals accuracy.
    overall_accuracy = share(F.sum("hits"), F.sum("support"))
    return (
        class_scores(df, label, prediction, by, rows)
        .groupBy(*cols(by))
        .agg(
            F.sum("support").alias("n"),
            overall_accuracy.alias("accuracy"),
            _weighted_mean("precision_score").alias("weighted_precision"),
            overall_accuracy.alias("weighted_recall"),
            _weighted_mean("f1_score").alias("weighted_f1"),
        )
    )


def classification_report(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    rows: str | None = None,
) -> DataFrame:
    """Return one ``entry`` per class, plus ``macro`` and ``weighted`` averages and ``accuracy``.

    Accuracy is reported in the ``f1_score`` column because it equals micro-averaged F1.
    """
    scores = class_scores(df, label, prediction, by, rows)
    null_score = F.lit(None).cast("double")
    summaries = {
        "macro": [F.avg(score) for score in SCORES],
        "weighted": [_weighted_mean(score) for score in SCORES],
        "accuracy": [null_score, null_score, share(F.sum("hits"), F.sum("support"))],
    }
    entries = [
        F.struct(
            F.lit(entry).alias("entry"),
            *[value.alias(score) for score, value in zip(SCORES, values)],
            F.sum("support").alias("support"),
        )
        for entry, values in summaries.items()
    ]
    per_class = scores.select(
        *cols(by), F.col("class").cast("string").alias("entry"), *SCORES, "support"
    )
    overall = scores.groupBy(*cols(by)).agg(F.array(*entries).alias("_entries"))
    return per_class.unionByName(overall.select(*cols(by), F.inline("_entries")))


def binary_outcomes(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count true and false positives and negatives for 0/1 labels. Supports streaming input."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return df.groupBy(*cols(by)).agg(
        *[
            F.count_if((col(label) == actual) & (col(prediction) == predicted)).alias(
                name
            )
            for name, (actual, predicted) in outcomes.items()
        ]
    )


def class_recall(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute support and recall for classes 0 and 1. Both recalls are 0 if a class is absent."""
    tp, fp, fn, tn = cols(["tp", "fp", "fn", "tn"])
    has_both_classes = (tn + fp > 0) & (tp + fn > 0)
    return binary_outcomes(df, label, prediction, by).select(
        *cols(by),
        (tn + fp).alias("n_class_0"),
        (tp + fn).alias("n_class_1"),
        F.when(has_both_classes, share(tn, tn + fp)).otherwise(0.0).alias("recall_0"),
        F.when(has_both_classes, share(tp, tp + fn)).otherwise(0.0).alias("recall_1"),
    )


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _drop_null_pairs(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.filter(col(label).isNotNull() & col(prediction).isNotNull())


def _weighted_mean(score: str) -> Column:
    return share(F.sum(F.col(score) * F.col("support")), F.sum("support"))
