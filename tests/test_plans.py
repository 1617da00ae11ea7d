"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from tabforge.plans.evaluation import predictions, quality
from tabforge.plans.features import derived, preprocessing, sampling
from tabforge.plans.training import linear, trees
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        derived.date_features,
        derived.keyword_flags,
        derived.median_split_label,
        derived.ensemble_training_table,
        preprocessing.impute_median,
        preprocessing.standard_scale,
        preprocessing.one_hot_top_genres,
        sampling.nested_samples,
        linear.logistic_multinomial,
        trees.tree_classifier,
    ],
)
def test_fitted_queries_use_single_scan_without_shuffle_or_python_udfs(
    spark, tiny_dir, query
):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python", plan)


@pytest.mark.parametrize(
    "query",
    [
        quality.roc_curve,
        quality.roc_auc,
        quality.best_threshold,
        quality.confusion_matrix,
        predictions.softmax_column,
        predictions.residual_histogram,
        preprocessing.label_encode,
    ],
)
def test_grouped_queries_avoid_single_partition_and_cross_joins(spark, tiny_dir, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_physical_plan(query(spark, tiny_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(quality.class_recall(spark, tiny_dir))
    assert "PushedFilters: [In(true_label" in plan
    assert "probability" not in plan
