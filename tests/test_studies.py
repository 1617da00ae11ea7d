"""Each study's output files must reproduce the metrics it returns."""

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tabforge.plans.features.derived import tree_training_table
from tabforge.plans.studies import (
    handoff,
    linear,
    overfitting,
    preparation,
    trees,
)
from tabforge.plans.tasks import PROFILE_FEATURES
from tabforge.sources.csv import write_csv
from tabforge.sources.schemas import UnusableInput
from tabforge.sources.tables import read_table, table_path
from tabforge.stages import load_model
from tests.local_models import (
    build_design_matrices,
    fit_logistic_weights,
    softmax,
)
from tests.support import (
    pairwise_auc,
    r_squared,
    read_csv_folder,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def written(tmp_path):
    return lambda name: read_csv_folder(tmp_path / f"{name}.csv")


def collect_by_first_column(df):
    return {row[0]: row for row in df.collect()}


def test_preparation_writes_train_and_test_files_per_task(
    spark, tiny_dir, tmp_path, written
):
    prepared = preparation.prepare_dataset(spark, tiny_dir, str(tmp_path)).toPandas()
    indicators = written("prepared").filter(like="genre_group_")
    assert indicators.shape == (len(prepared), prepared.genre_group.nunique())
    assert (indicators.sum(axis=1) == 1).all()
    for task, (split_col, target_col) in preparation.TASKS.items():
        for split, expected_rows in prepared.groupby(split_col):
            actual_rows = written(f"{split}_{task}")
            assert set(actual_rows.serial_no) == set(expected_rows.serial_no)
            assert {"game", "duration", "is_popular_genre"} & set(
                actual_rows.columns
            ) == {target_col}
    for name, *shape in written("table_sizes").values:
        assert written(name).shape == tuple(shape)
    missing_counts = written("missing_values")
    assert missing_counts.missing_before.sum() > 0 == missing_counts.missing_after.sum()
    assert written("class_counts").n_rows.sum() == 2 * len(prepared)


@pytest.mark.parametrize("study", [preparation, trees, handoff, linear])
def test_missing_column_fails_the_job(spark, tiny_dir, study):
    with pytest.raises(UnusableInput, match="missing columns"):
        study.run(spark, table_path(tiny_dir, "game_profiles"))


def test_linear_study(spark, tiny_dir, tmp_path, written):
    metrics = collect_by_first_column(
        linear.linear_study(spark, tiny_dir, str(tmp_path))
    )
    predictions = written("predictions")
    ratings, prices = (
        predictions.dropna(subset=name) for name in ("actual_rating", "actual_code")
    )
    assert predictions.game_id.is_unique
    regressors = ["linear", "ridge", "lasso"]
    for name in regressors:
        expected = len(ratings), r_squared(
            ratings.actual_rating, ratings[f"predicted_{name}"]
        )
        assert (metrics[name].n_test, metrics[name].r2) == pytest.approx(expected)
    best_regressor = max(regressors, key=lambda name: metrics[name].r2)
    assert [name for name in metrics if metrics[name].is_best] == [best_regressor]
    assert (
        metrics["logistic"].accuracy
        == (prices.actual_code == prices.predicted_code).mean()
    )
    assert written("confusion_matrix").n.sum() == metrics["logistic"].n_test
    assert len(written("metrics")) == 4 and len(written("coefficients")) == 8


def test_tree_study(spark, small_dir, tmp_path, written):
    metrics = collect_by_first_column(trees.tree_study(spark, small_dir, str(tmp_path)))
    reg_preds = written("regression_predictions")
    clf_preds = written("classification_predictions")
    r2 = metrics["regression"].r2
    auc = metrics["classification"].roc_auc
    assert r2 >= 0.5
    assert r2 == pytest.approx(r_squared(reg_preds.duration_days, reg_preds.prediction))
    assert auc >= 0.7 and auc == pytest.approx(
        pairwise_auc(clf_preds.is_aaa, clf_preds.probability)
    )
    roc_points = written("roc_points").sort_values("point_no")
    expected_threshold = roc_points.threshold[
        np.hypot(roc_points.fpr, 1 - roc_points.tpr).idxmin()
    ]
    assert metrics["classification"].best_threshold == expected_threshold
    for task, row in metrics.items():
        assert written(f"{task}_rules").n_rows.max() == row.n_train
        assert written(f"{task}_importances").importance.sum() == pytest.approx(1)


def load_tree_rows(spark, data_dir):
    rows = tree_training_table(spark, data_dir).toPandas()
    return rows.sort_values("serial_no", ignore_index=True)


def test_overfit_study(spark, small_dir, tmp_path):
    report = collect_by_first_column(
        overfitting.forest_overfit_study(spark, small_dir, str(tmp_path))
    )
    profiles = pd.read_parquet(table_path(small_dir, "game_profiles")).drop(
        columns="is_aaa"
    )
    for name, row in report.items():
        scored = pd.read_parquet(tmp_path / f"{name}_predictions.parquet").merge(
            profiles
        )
        correct = (scored.predicted_label == scored.is_aaa).groupby(scored.split)
        assert correct.size().to_dict() == {"train": row.n_train, "test": row.n_test}
        assert correct.mean().tolist() == pytest.approx(
            [row.test_accuracy, row.train_accuracy]
        )
        assert (
            row.test_accuracy >= 0.73
            and abs(row.test_accuracy - row.oob_accuracy) <= 0.05
        )
        (forest,) = load_model(spark, str(tmp_path / f"{name}.model")).stages
        assert forest.shape().items() <= row.asDict().items()
    limited, full = report["limited"], report["full"]
    assert (limited.max_depth, limited.min_leaf_rows, limited.min_split_rows) == (
        10,
        2,
        5,
    )
    assert (full.min_leaf_rows, full.min_split_rows) == (1, 2) and full.max_depth > 10
    class_counts = (
        scored[scored.split == "train"].groupby([*PROFILE_FEATURES, "is_aaa"]).size()
    )
    max_accuracy = class_counts.groupby(PROFILE_FEATURES).max().sum() / full.n_train
    assert max_accuracy - 0.003 <= full.train_accuracy <= max_accuracy


@pytest.mark.parametrize(
    ("study", "name", "most_jobs"),
    [
        (preparation, "giveaways", 36),
        (linear, "game_ratings", 58),
        (trees, "giveaways", 84),
    ],
)
def test_studies_limit_job_count_and_clean_up_temp_tables(
    spark, tiny_dir, study, name, most_jobs
):
    sc, job_group = spark.sparkContext, study.__name__
    sc.setJobGroup(job_group, job_group)
    try:
        result = study.run(spark, table_path(tiny_dir, name))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("table-*"))
    assert result.count() > 0
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) <= most_jobs


def test_training_resumes_from_the_prepared_files(spark, tiny_dir, tmp_path, written):
    first_run_rows = collect_sorted_rows(
        handoff.prepare_then_train(spark, tiny_dir, str(tmp_path))
    )
    prepared = written("prepared").set_index("serial_no", drop=False).sort_index()
    x, y, x_test = build_design_matrices(
        prepared, handoff.FEATURES, "label", stratified=True
    )
    expected = softmax(x_test.to_numpy() @ fit_logistic_weights(x, y, [0, 1]))[:, 1]
    np.testing.assert_allclose([row[2] for row in first_run_rows], expected, atol=1e-6)
    part_files = set(tmp_path.glob("prepared.csv/part-*"))
    resumed_df = handoff.prepare_then_train(spark, tiny_dir, str(tmp_path))
    np.testing.assert_allclose(
        collect_sorted_rows(resumed_df), first_run_rows, atol=1e-9
    )
    assert set(tmp_path.glob("prepared.csv/part-*")) == part_files


def test_training_rejects_partial_writes_and_missing_columns(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("serial_no\n1\n")
    with pytest.raises(UnusableInput, match="not written to the end"):
        handoff.train(spark, str(tmp_path), str(tmp_path / "out"))
    write_csv(spark.range(3).toDF("serial_no"), str(tmp_path / "narrow.csv"))
    with pytest.raises(UnusableInput, match="missing columns: start_year.*label"):
        handoff.train(spark, str(tmp_path / "narrow.csv"), str(tmp_path / "out"))
