from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.models import backprop, blocks
from tabforge.models.base import NoTrainingRows
from tabforge.models.networks import COPIES_SETTING, NetworkClassifier, NetworkRegressor
from tabforge.models.samples import PART_COL, Samples
from tabforge.operators.splits import held_out_rows, split_stratified
from tabforge.plans.tasks import budget_task
from tabforge.plans.training import networks
from tests.support import (
    cores_reported,
    read_csv_folder,
    collect_sorted_rows,
    save_and_load_model,
    settings_changed,
    with_scan_counter,
)

LEARNER = NetworkClassifier(["a", "b"], "y", key="id", hidden=(16, 8), max_epochs=25)


@pytest.fixture(scope="module")
def xor(spark):
    points_df = spark.range(0, 12_000, numPartitions=4).selectExpr(
        "id", "randn(1) a", "randn(2) b"
    )
    return points_df.selectExpr("*", "int(a * b > 0) AS y")


@pytest.mark.parametrize("is_classifier", [True, False])
def test_gradients_match_finite_differences(is_classifier):
    rng = np.random.default_rng(0)
    widths = [3, 5, 4, 1]
    x = rng.normal(size=(9, 3))
    y = rng.integers(0, 2, 9).astype(float)
    config = backprop.TrainingConfig(is_classifier, l2=0.3, batch_size=9, step_size=0)

    def loss_and_gradient(parameters):
        gradient = np.empty_like(parameters)
        layers, layer_grads = (
            backprop.unpack_layers(vector, widths) for vector in (parameters, gradient)
        )
        return backprop.backward(layers, layer_grads, x, y, config), gradient

    initial_params = backprop.initial_parameters(widths, seed=1)
    finite_differences = [
        (
            loss_and_gradient(initial_params + step)[0]
            - loss_and_gradient(initial_params - step)[0]
        )
        / 2e-6
        for step in 1e-6 * np.eye(len(initial_params))
    ]
    np.testing.assert_allclose(
        loss_and_gradient(initial_params)[1], finite_differences, atol=1e-6
    )


def test_model_averaging_learns_xor_and_restores_best_epoch(spark, xor, tmp_path):
    model = LEARNER.fit(xor)
    loaded_model = save_and_load_model(spark, model, tmp_path)
    validation_df = held_out_rows(
        split_stratified(xor, "id", "y", 0.2, "42:validation")
    )
    scored_pdf = loaded_model.transform(validation_df).toPandas()
    accuracy = (scored_pdf.predicted_label == scored_pdf.y).mean()
    assert accuracy == pytest.approx(max(model.validation_scores))
    assert accuracy > 0.97


@pytest.mark.parametrize("kind", [NetworkClassifier, NetworkRegressor])
def test_parameters_are_independent_of_parallelism_and_joint_training(spark, xor, kind):
    learner = kind(["a", "b"], "y", key="id", hidden=(16, 8), max_epochs=7)
    with cores_reported(spark, 2):
        standalone_model = learner.fit(xor)
    with cores_reported(spark, 8):
        _, sweep_model = learner.fit_layouts(xor.repartition(9), [(4,), learner.hidden])
    assert len(standalone_model.losses) == 7
    assert (standalone_model.parameters == sweep_model.parameters).all()


@pytest.mark.parametrize("kind", [NetworkClassifier, NetworkRegressor])
def test_nested_samples_share_scans_and_train_independent_models(xor, kind):
    learner = kind(["a", "b"], "y", key="id", hidden=(4,), max_epochs=2)
    df = xor.where("id < 6000").withColumn(PART_COL, F.expr("int(id % 7)"))
    (tracked_df, get_scan_count), scan_counts = with_scan_counter(df), []
    for ends in ([3, 7], range(1, 8)):
        models = learner.fit_samples(Samples(tracked_df, [range(end) for end in ends]))
        scan_counts.append(get_scan_count())
    assert scan_counts[0] == scan_counts[1] <= 5
    standalone_model = learner.fit(df.where(f"{PART_COL} < 3"))
    assert models[2].validation_scores == standalone_model.validation_scores
    assert (models[2].parameters == standalone_model.parameters).all()
    with pytest.raises(NoTrainingRows):
        learner.fit_samples(Samples(df, [[0], [9]]))


def test_single_replica_matches_local_adam_regardless_of_block_size(
    spark, xor, monkeypatch
):
    df = xor.where("id < 3000")
    data = (
        df.orderBy(F.xxhash64("id"))
        .select("a", "b", "y")
        .toPandas()
        .to_numpy(np.float32)
    )
    widths = [2, 16, 8, 1]
    config = backprop.TrainingConfig(True, 0.001, 32, 0.001)
    state = np.outer([1, 0, 0], backprop.initial_parameters(widths, 42)).astype(
        np.float32
    )
    for epoch in range(3):
        order = np.random.default_rng([42, epoch, 0]).permutation(3_000)
        backprop.train_minibatches(
            state, widths, data[order, :2], data[order, 2], 94 * epoch, config
        )
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 100)
    with settings_changed(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "77"}
    ):
        model = replace(LEARNER, copies=1, validation=0, max_epochs=3).fit(df)
    np.testing.assert_allclose(model.parameters, state[0], atol=1e-6)


def test_session_config_sets_replica_count(spark, xor, monkeypatch):
    monkeypatch.setattr("tabforge.models.networks.SHUFFLED_ROWS", 700)
    learner = replace(LEARNER, validation=0, max_epochs=2)
    default_model = learner.fit(xor)
    explicit_model = replace(learner, copies=3).fit(xor)
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 100)
    with settings_changed(spark, {COPIES_SETTING: "3"}):
        assert learner.fit(xor).losses == explicit_model.losses != default_model.losses


def test_training_without_validation_stops_on_loss_plateau(xor):
    frozen_model = replace(LEARNER, validation=0, step_size=0).fit(xor.limit(200))
    assert len(frozen_model.losses) == 1 + LEARNER.patience + 1


def test_architecture_sweep_stops_each_model_at_first_plateau(spark, small_dir):
    task = budget_task(spark, small_dir).standardised()
    learner = networks.make_classifier_without_validation(task, max_epochs=300)
    plateaued = []
    for model in learner.fit_layouts(task.train, networks.HIDDEN_LAYER_SIZES):
        losses = model.losses
        improvements = "".join(
            "+" if loss <= min(losses[:n], default=np.inf) - 0.0001 else "-"
            for n, loss in enumerate(losses)
        )
        plateaued.append("-" * 11 in improvements)
        assert len(losses) == (
            improvements.index("-" * 11) + 11 if plateaued[-1] else 300
        )
    assert any(plateaued)


def test_training_history_ends_after_eleven_epochs_without_improvement(
    spark, small_dir, tmp_path
):
    epochs, losses, scores, is_best = zip(
        *collect_sorted_rows(networks.training_history(spark, small_dir, str(tmp_path)))
    )
    improvements = "".join(
        "+" if score >= max(scores[:n], default=0) + 0.0001 else "-"
        for n, score in enumerate(scores)
    )
    assert epochs == tuple(range(1, len(epochs) + 1))
    assert improvements.index("-" * 11) == len(improvements) - 11
    assert sum(is_best) == 1 and is_best[scores.index(max(scores))]
    assert 0 < losses[-1] < min(losses[0], 0.47)
    assert read_csv_folder(tmp_path / "summary.csv").values.tolist() == [
        [len(epochs), losses[-1]]
    ]
    layers = sorted(read_csv_folder(tmp_path / "layers.csv").values.tolist())
    assert layers == [[1, 4, 64, 64], [2, 64, 32, 32], [3, 32, 1, 1]]
