import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabforge.operators import windows
from tabforge.operators.ordering import top_k, with_rank
from tabforge.operators.skew import find_skewed_keys
from tests.support import collect_sorted_rows, table


@pytest.fixture
def lopsided(spark):
    """Return skewed data: one group with half the rows, a large null group and many small ones."""
    return spark.range(2000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 3 > 0 THEN id % 101 END AS g",
        "id",
        "id % 7 AS amount",
        "nullif(id % 3, 0) AS gappy",
    )


@pytest.mark.parametrize("min_sliced_rows", [0, 500, 10_000])
def test_sliced_windows_match_native_windows(lopsided, monkeypatch, min_sliced_rows):
    monkeypatch.setattr(windows, "MIN_SLICED_ROWS", min_sliced_rows)
    window = Window.partitionBy("g").orderBy(F.desc("id"))
    expected_df = lopsided.select(
        "*",
        F.lag("gappy").over(window),
        F.lead("gappy").over(window),
        F.sum("amount").over(window),
        F.sum("amount").over(Window.partitionBy("g")),
    )

    def add_window_columns(groups):
        return groups.with_neighbours(["gappy"]).with_running_totals(
            {"amount": F.col("amount")}
        )

    actual_df = windows.apply_window(
        lopsided, ["g"], [F.desc("id")], add_window_columns
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_find_skewed_keys_returns_only_keys_above_size_threshold(lopsided):
    assert find_skewed_keys(lopsided, F.expr("coalesce(g, -1)"), pieces_per_task=1) == {
        50: 5,
        -1: 2,
    }
    assert find_skewed_keys(lopsided.limit(0), F.col("id"), pieces_per_task=1) == {}


def test_skewed_group_is_split_across_partitions(spark):
    df = spark.range(100_000).selectExpr("if(id % 2 = 0, -1, id % 999) AS g", "id")
    totals_df = windows.apply_window(
        df, ["g"], ["id"], lambda groups: groups.with_running_totals({"n": F.lit(1)})
    )
    partition_sizes = (
        totals_df.groupBy(F.spark_partition_id()).agg(F.count("n_so_far")).collect()
    )
    assert max(n for _, n in partition_sizes) < 100_000 / 8


def test_ranks_are_consecutive_across_partitions(spark):
    ranked_df = with_rank(
        spark.range(1000).repartition(5), [F.desc("id")], "place", start=0
    )
    assert collect_sorted_rows(ranked_df) == [(n, 999 - n) for n in range(1000)]


def test_top_k_breaks_ties_by_secondary_sort_columns(spark):
    df = table(spark, [("b", 2), ("a", 2), ("c", 3), ("d", 1)], "name string, n int")
    assert collect_sorted_rows(top_k(df, [F.desc("n"), "name"], 2, "rank")) == [
        ("a", 2, 2),
        ("c", 3, 1),
    ]
