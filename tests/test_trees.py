import numpy as np
import pytest
from tabforge.plans.training import trees
from tests.support import pairwise_auc, r_squared, table


def test_leaves_predict_the_mean_of_their_training_rows(spark, small_dir):
    scored = trees.tree_regressor(spark, small_dir).toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    leaf_stats = train.groupby("predicted_days").duration_days.agg(["mean", "size"])
    assert 16 < len(leaf_stats) <= 32 and leaf_stats["size"].min() >= 5
    np.testing.assert_allclose(leaf_stats.index, leaf_stats["mean"])
    assert r_squared(test.duration_days, test.predicted_days) >= 0.38


def test_leaves_predict_class_weighted_probabilities(spark, small_dir):
    scored = trees.tree_classifier(spark, small_dir).toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    weights = 1 / train.groupby("is_aaa").is_aaa.transform("size")
    assert 8 < scored.probability.nunique() <= 16
    for probability, leaf in train.groupby("probability"):
        assert probability == pytest.approx(
            np.average(leaf.is_aaa, weights=weights[leaf.index])
        )
    assert pairwise_auc(test.is_aaa, test.probability) >= 0.77


def test_child_row_counts_and_target_totals_sum_to_parent(spark, small_dir):
    for _, nodes in trees.tree_segments(spark, small_dir).toPandas().groupby("task"):
        nodes = nodes.set_index("node_path")
        assert nodes.n_rows.min() >= 5
        np.testing.assert_allclose(nodes.row_share, nodes.n_rows / nodes.n_rows["T"])
        totals = nodes.n_rows * nodes.mean_target
        for path in nodes.dropna(subset="split_feature").index:
            assert (
                nodes.n_rows[path]
                == nodes.n_rows[path + "L"] + nodes.n_rows[path + "R"]
            )
            assert totals[path] == pytest.approx(
                totals[path + "L"] + totals[path + "R"]
            )


def test_start_month_has_highest_feature_importance_in_both_trees(spark, small_dir):
    for _, ranking in (
        trees.tree_importance(spark, small_dir).toPandas().groupby("task")
    ):
        assert ranking.importance.sum() == pytest.approx(1)
        assert ranking.set_index("importance_rank").feature[1] == "start_month"
