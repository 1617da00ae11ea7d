"""Streaming output must be independent of arrival order, batching, restarts and crashes."""

import os
import random
import shutil
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tabforge.streaming import files, listings, sinks
from tabforge.streaming.sinks import InsertOnceTable, UpsertTable
from tests.support import pairwise_auc, collect_sorted_rows, table


class FileArrivalSimulator:
    """Simulate a file source by delivering a table's shuffled rows one file at a time."""

    def __init__(
        self, source_dir: str, name: str, data_dir: Path, num_files: int = 4
    ) -> None:
        rows = pq.read_table(f"{source_dir}/{name}.parquet")
        shuffled_indices = random.Random(1).sample(range(rows.num_rows), rows.num_rows)
        self.waiting = [
            rows.take(shuffled_indices[i::num_files]) for i in range(num_files)
        ]
        self.inbox = data_dir / f"{name}.parquet"
        self.inbox.mkdir(parents=True)
        self.data_dir = str(data_dir)
        shutil.copyfile(
            f"{source_dir}/giveaways.parquet", data_dir / "giveaways.parquet"
        )

    def deliver(self, num_files: int, days_old: int = 0) -> None:
        for _ in range(num_files):
            path = self.inbox / f"{len(self.waiting)}.parquet"
            pq.write_table(self.waiting.pop(), path)
            os.utime(path, (time.time() - days_old * files.SECONDS_PER_DAY,) * 2)


def run_with_restart_and_crash(spark, run_query, simulator, output_dir, monkeypatch):
    """Run with no files, then one; crash after writing the second, then restart with all files.

    The last file is a backfill, with a modification time a month before the files already read.
    """
    monkeypatch.setattr(files, "MAX_FILES_PER_BATCH", 1)
    run_query(spark, simulator.data_dir, output_dir).count()
    simulator.deliver(1)
    run_query(spark, simulator.data_dir, output_dir)
    simulator.deliver(2)
    with monkeypatch.context() as patch:
        for sink, method in [(UpsertTable, "upsert"), (InsertOnceTable, "insert")]:
            patch.setattr(sink, method, _crash_after(getattr(sink, method)))
        with pytest.raises(StreamingQueryException, match="crash"):
            run_query(spark, simulator.data_dir, output_dir)
    simulator.deliver(1, days_old=30)
    return run_query(spark, simulator.data_dir, output_dir)


def _crash_after(write_fn):
    def write_then_crash(*args):
        write_fn(*args)
        raise RuntimeError("crash")

    return write_then_crash


def test_each_change_is_scored_once_by_the_same_model(
    spark, small_dir, tmp_path, monkeypatch
):
    simulator = FileArrivalSimulator(small_dir, "giveaway_feed", tmp_path / "in")
    fit_calls = []
    fit = listings.AdaBoost.fit
    monkeypatch.setattr(
        listings.AdaBoost, "fit", lambda *args: fit_calls.append(args) or fit(*args)
    )
    scored = run_with_restart_and_crash(
        spark,
        listings.stream_score_listings,
        simulator,
        str(tmp_path / "out"),
        monkeypatch,
    ).toPandas()
    changes = (
        pq.read_table(f"{small_dir}/giveaway_feed.parquet")
        .to_pandas()
        .drop_duplicates()
    )
    assert len(fit_calls) == 1
    assert sorted(scored.change_id) == sorted(changes.change_id)
    assert scored.serial_no.isna().sum() == changes.serial_no.isna().sum() > 0
    assert scored.probability.between(0, 1).all()
    assert pairwise_auc(scored.is_popular, scored.probability) >= 0.72


def test_partially_written_batch_is_ignored_until_replayed(spark, tmp_path):
    sink = InsertOnceTable(spark, str(tmp_path), spark.range(0).schema, "id")
    sink.insert(sink.unseen(spark.range(3), 0), 0)
    (tmp_path / "version=1").mkdir()
    pq.write_table(pa.table({"id": [3]}), tmp_path / "version=1" / "part-0.parquet")
    assert sink.read().count() == 3
    sink.insert(sink.unseen(spark.range(2, 5), 1), 1)
    assert collect_sorted_rows(sink.read()) == collect_sorted_rows(spark.range(5))


def get_input_folders(df, root):
    return {file.split(f"{root}/")[1].rpartition("/")[0] for file in df.inputFiles()}


def test_late_change_does_not_overwrite_newer_compacted_record(
    spark, tmp_path, monkeypatch
):
    def make_df(*rows):
        return table(spark, rows, "k int, at int, v string")

    monkeypatch.setattr(sinks, "FOLDERS_PER_MERGE", 2)
    sink = UpsertTable(spark, str(tmp_path), make_df().schema, ["k"], ["at"])
    sink.seed(make_df((1, None, "seed"), (2, None, "seed")))
    batches = [
        make_df((1, 5, "a"), (1, 9, "b")),
        make_df((3, 1, "c")),
        make_df((1, 7, "late"), (3, 1, "d")),
    ]
    for batch_id in (0, 1, 1, 2):
        sink.upsert(batches[batch_id], batch_id)
    expected = [(1, 9, "b"), (2, None, "seed"), (3, 1, "d")]
    compacted_dir = "changes/_tier_1/version=1"
    assert get_input_folders(sink.read(), tmp_path) == {
        "seed/version=0",
        compacted_dir,
        "changes/version=2",
    }
    assert collect_sorted_rows(sink.read()) == expected
    monkeypatch.setattr(sinks, "is_finished", lambda *_: False)
    assert compacted_dir not in get_input_folders(sink.read(), tmp_path)
    assert collect_sorted_rows(sink.read()) == expected


def test_deduplication_reads_existing_keys_from_compacted_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "FOLDERS_PER_MERGE", 2)
    sink = InsertOnceTable(spark, str(tmp_path), spark.range(0).schema, "id")
    for batch_id in range(5):
        sink.insert(
            spark.range(100 * batch_id, 100 * batch_id + 90, numPartitions=1), batch_id
        )
    unseen_df = sink.unseen(
        table(spark, [(3,), (95,), (489,), (490,), (490,)], "id bigint"), 5
    )
    assert get_input_folders(unseen_df, tmp_path) == {"_tier_2/version=3", "version=4"}
    assert collect_sorted_rows(unseen_df) == [(95,), (490,)]
    assert spark.read.parquet(str(tmp_path)).count() == sink.read().count() == 450
