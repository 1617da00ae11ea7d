"""Compare predictions, metrics and feature importances across models."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import col, cols, finite, explode_records
from tabforge.functions.numeric import grade_bands, predicted_label, row_mean
from tabforge.metrics.classification import weighted_scores
from tabforge.metrics.roc import roc_auc
from tabforge.operators.ordering import top_k

MODEL_COLUMN = "model_name"

# Exclusive lower bound on the score for each grade.
ACCURACY_GRADES = {"good": 0.7, "fair": 0.6}
R2_GRADES = {"good": 0.7, "fair": 0.5}
LOWEST_GRADE = "poor"


def accuracy_grade(accuracy_col: str = "accuracy") -> Column:
    """Grade a classifier's accuracy as ``good``, ``fair`` or ``poor``."""
    return grade_bands(accuracy_col, ACCURACY_GRADES, LOWEST_GRADE)


def r2_grade(r2_col: str = "r2") -> Column:
    """Grade a regressor's R-squared as ``good``, ``fair`` or ``poor``."""
    return grade_bands(r2_col, R2_GRADES, LOWEST_GRADE)


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    source_col: str, dfs_by_source: Mapping[str, DataFrame]
) -> DataFrame:
    """Prepend a source name column to each DataFrame, then apply :func:`union_tables`."""
    return union_tables(
        df.select(F.lit(name).alias(source_col), "*")
        for name, df in dfs_by_source.items()
    )


def metrics_to_long(
    metrics_df: DataFrame, key: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into ``metric, value`` rows, dropping missing values."""
    return metrics_df.unpivot(cols(key), cols(metric_cols), "metric", "value").dropna(
        subset="value"
    )


def best_model(
    metrics_df: DataFrame,
    metric: str,
    preference: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the model with the highest metric per group, and the model count as ``n_models``.

    Ties are broken by ``preference`` order, then by ascending model name.
    """
    sort_key = F.struct(
        col(metric).isNull(), -col(metric), _preference_index(preference), MODEL_COLUMN
    )
    best = F.min_by(F.struct(MODEL_COLUMN, col(metric)), sort_key).alias("_best")
    aggregated_df = metrics_df.groupBy(*cols(by)).agg(
        best, F.count("*").alias("n_models")
    )
    return aggregated_df.select(*cols(by), "_best.*", "n_models")


def rank_models(
    metrics_df: DataFrame, metric: str, models: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank the listed models from 1 by descending metric, breaking ties by list order."""
    sort_keys = [col(metric).desc_nulls_last(), _preference_index(models)]
    return top_k(metrics_df, sort_keys, len(models), rank_col)


def mark_best(metrics_df: DataFrame, metric: str, models: Sequence[str]) -> DataFrame:
    """Add an ``is_best`` flag, true only for the model ranked first by :func:`rank_models`."""
    ranked_df = rank_models(metrics_df, metric, models, "_rank")
    return ranked_df.withColumn("is_best", F.col("_rank") == 1).drop("_rank")


def scores_by_model(
    scored_df: DataFrame, keep_cols: Sequence[str], probability_cols: Mapping[str, str]
) -> DataFrame:
    """Unpivot per-model probability columns into one row per model and add ``predicted_label``."""
    model_scores = explode_records(
        {MODEL_COLUMN: F.lit(m), "probability": col(p)}
        for m, p in probability_cols.items()
    )
    long_df = scored_df.select(*cols(keep_cols), model_scores)
    return long_df.withColumn("predicted_label", predicted_label("probability"))


def prediction_table(
    scores_df: DataFrame, key: Sequence[str], label: str, prefixes: Mapping[str, str]
) -> DataFrame:
    """Pivot scores from one row per example and model to one row per example.

    ``prefixes`` maps each model to include to the prefix of its ``_prediction`` and
    ``_probability`` columns. ``mean_probability`` averages the non-null probabilities.
    """
    agg_exprs = []
    for model, prefix in prefixes.items():
        is_model = F.col(MODEL_COLUMN) == model
        agg_exprs += [
            F.max(F.when(is_model, F.col("predicted_label"))).alias(
                f"{prefix}_prediction"
            ),
            F.max(F.when(is_model, finite("probability"))).alias(
                f"{prefix}_probability"
            ),
        ]
    return (
        scores_df.filter(F.col(MODEL_COLUMN).isin(list(prefixes)))
        .groupBy(*cols(key))
        .agg(F.max(col(label)).alias(label), *agg_exprs)
        .withColumn(
            "mean_probability", row_mean(f"{p}_probability" for p in prefixes.values())
        )
    )


def classifier_metrics(scores_df: DataFrame, label: str) -> DataFrame:
    """Compute accuracy, weighted scores and ROC AUC per model from long-format scores."""
    auc_df = roc_auc(scores_df, label, "probability", [MODEL_COLUMN]).select(
        MODEL_COLUMN, "roc_auc"
    )
    return weighted_scores(scores_df, label, "predicted_label", [MODEL_COLUMN]).join(
        auc_df, MODEL_COLUMN, "left"
    )


def rank_features(
    importances_df: DataFrame, top: int, by: str = "importance"
) -> DataFrame:
    """Return the ``top`` features with ``importance_rank``, breaking ties by ascending name."""
    return top_k(importances_df, [col(by).desc(), "feature"], top, "importance_rank")


def merge_importances(dfs_by_prefix: Mapping[str, DataFrame], top: int) -> DataFrame:
    """Rank the features that all models share by the mean of their ``<prefix>_importance``."""
    importance_cols = [f"{prefix}_importance" for prefix in dfs_by_prefix]
    renamed_dfs = [
        df.select("feature", F.col("importance").alias(name))
        for name, df in zip(importance_cols, dfs_by_prefix.values())
    ]
    joined_df = reduce(lambda left, right: left.join(right, "feature"), renamed_dfs)
    averaged_df = joined_df.withColumn("mean_importance", row_mean(importance_cols))
    return rank_features(averaged_df, top, by="mean_importance")


def _preference_index(models: Sequence[str]) -> Column:
    index_exprs = [
        F.when(F.col(MODEL_COLUMN) == model, index)
        for index, model in enumerate(models)
    ]
    return F.coalesce(*index_exprs, F.lit(len(models)))
