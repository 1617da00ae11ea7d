import pytest
from pyspark.sql import functions as F

from tabforge.operators.joins import attach_columns, join_lookup
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    settings_changed,
    table,
)

NO_BROADCAST_OR_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_and_broadcast_joins_match_null_safe_join(
    spark, how, max_broadcast_bytes
):
    rows = [(1, "copy")] * 50 + [(None, "a"), (2, "b"), (9, "c")] * 4
    df = table(spark, rows, "k int, v string")
    lookup_df = table(spark, [(1, 10), (2, 20), (3, 30), (None, 0)], "k bigint, w int")
    expected_df = df.join(
        lookup_df.toDF("j", "w"), F.col("k").eqNullSafe(F.col("j")), how
    ).drop("j")
    joined_df = join_lookup(df, lookup_df, ["k"], how, max_broadcast_bytes)
    assert joined_df.columns == expected_df.columns
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(expected_df)


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    df = spark.range(30_000).selectExpr("if(id % 2 = 0, 0, id) AS k")
    lookup_df = spark.range(30_000).selectExpr("id AS k", "-id AS w")
    with settings_changed(spark, NO_BROADCAST_OR_SKEW_JOIN_CONF):
        joined_df = join_lookup(df, lookup_df, ["k"], max_broadcast_bytes=1000)
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("w")).collect()
        )
    assert sum(n for _, n in partition_sizes) == 30_000
    assert max(n for _, n in partition_sizes) < 30_000 / 4


def test_long_strings_count_towards_broadcast_limit(spark):
    lookup_df = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    with settings_changed(spark, NO_BROADCAST_OR_SKEW_JOIN_CONF):
        joined_df = join_lookup(
            spark.range(10), lookup_df, ["id"], max_broadcast_bytes=5000
        )
        assert "_lookup_salt" in get_physical_plan(joined_df)


def test_attach_columns_outer_joins_on_key(spark):
    left_df = table(spark, [(1, None), (2, "b")], "k int, a string")
    right_df = table(spark, [(3, None), (2, "y")], "k int, b string")
    assert collect_sorted_rows(attach_columns(left_df, right_df, ["k"])) == [
        (1, None, None, "left"),
        (2, "b", "y", "both"),
        (3, None, None, "right"),
    ]
