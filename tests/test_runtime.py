from types import SimpleNamespace

import pytest

from tabforge import cli, runtime
from tests.support import read_csv_folder


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in runtime.materialize(spark.range(3)).inputFiles()
    )
    assert runtime.unique_shared_path(spark, "job") != runtime.unique_shared_path(
        spark, "job"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(spark, spark.range(5).count, lambda: "b") == [
        5,
        "b",
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_cli_lists_and_runs_queries(command, tiny_dir, tmp_path):
    assert "roc_curve" in command("list") and "read_table" not in command("list")
    assert "row_no" in command(
        "query", "preview_rows", "--data", tiny_dir, "--output", tmp_path
    )
    assert (tmp_path / "result.parquet" / "_SUCCESS").exists()


def test_cli_train_reads_prepare_output(command, tiny_dir, tmp_path):
    command(
        "prepare",
        "--input",
        f"{tiny_dir}/giveaways.parquet",
        "--output",
        tmp_path / "ready",
    )
    command(
        "train", "--input", tmp_path / "ready" / "prepared.csv", "--output", tmp_path
    )
    assert read_csv_folder(tmp_path / "predictions.csv").probability.between(0, 1).all()


def test_cli_exits_with_error_message_when_inputs_are_missing(
    command, capsys, tmp_path
):
    missing_paths = [tmp_path / "a.csv", tmp_path / "b.parquet"]
    with pytest.raises(SystemExit) as exc_info:
        command("ensemble-study", "--input", *missing_paths, "--output", tmp_path)
    assert exc_info.value.code == 1 and "no usable input" in capsys.readouterr().err
