from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabforge.operators import splits
from tests.support import get_holdout_keys, collect_sorted_rows, shuffle_keys, table


def held_out(df):
    return {row.id for row in splits.held_out_rows(df).collect()}


@pytest.mark.parametrize(
    ("rows", "test_size", "expected"),
    [
        (541, 0.3, 163),
        (540, 0.3, 162),
        (1, 0.3, 1),
        (100, 0.07, 7),
        (9, 0, 0),
        (9, 1, 9),
    ],
)
def test_random_split_holds_out_first_rows_in_hash_order(
    spark, rows, test_size, expected
):
    split_df = splits.split_random(spark.range(rows), "id", test_size)
    assert held_out(split_df) == set(shuffle_keys(range(rows))[:expected])


def test_random_split_refines_cutoff_iteratively_for_large_table(spark, monkeypatch):
    monkeypatch.setattr(splits, "MAX_LISTED_TOKENS", 1)
    split_df = splits.split_random(
        spark.range(200_003).repartition(7), "id", seed="other"
    )
    assert held_out(split_df) == set(shuffle_keys(range(200_003), "other")[:60_001])


@given(
    st.lists(
        st.sampled_from([None, "", "a", "A", "b", "b", "b"]), min_size=1, max_size=80
    )
)
def test_stratified_split_allocates_test_rows_by_largest_remainder(spark, labels):
    df = table(spark, enumerate(labels), "id int, label string")
    split_df = splits.split_stratified(df, "id", "label")
    assert held_out(split_df) == get_holdout_keys(dict(enumerate(labels)))
    counts_df = split_df.groupBy("label", "split").count()
    assert collect_sorted_rows(
        splits.stratified_sizes(df, "id", "label")
    ) == collect_sorted_rows(counts_df)


def test_stratified_split_handles_skewed_high_cardinality_labels(spark):
    label = "CASE WHEN id % 3 = 0 THEN 'huge' WHEN id % 50 > 0 THEN string(id % 997) END AS label"
    df = spark.range(5000).selectExpr("id", label)
    split_df = splits.split_stratified(df, "id", "label")
    assert split_df.columns == ["id", "label", "split"]
    assert split_df.count() == 5000
    assert held_out(split_df) == get_holdout_keys(dict(df.collect()))
    counts_df = split_df.groupBy("label", "split").count()
    assert collect_sorted_rows(
        splits.stratified_sizes(df, "id", "label")
    ) == collect_sorted_rows(counts_df)


@pytest.mark.parametrize("listed", [1, 20_000])
@pytest.mark.parametrize("label", ["label", None])
def test_overlapping_samples_are_split_independently(spark, monkeypatch, label, listed):
    monkeypatch.setattr(splits, "MAX_LISTED_TOKENS", listed)
    classes = [None, "a", "b", "b", "b", "", "b"]
    rows = [(n, n % 5 if n % 41 else None, classes[n % 7]) for n in range(3000)] + [
        (-1, 3, "rare")
    ]
    df = table(spark, rows, "id int, part int, label string")
    samples = [[0], [0, 1], range(5), [1, 3], [1, 0], [9], []]
    holdouts = splits.holdouts_per_sample(df, "id", "part", samples, label)
    assignments = dict(
        df.select("id", F.array(*[split.part for split in holdouts])).collect()
    )
    for index, (sample_parts, split) in enumerate(zip(samples, holdouts, strict=True)):
        labels = {
            key: value if label else 0
            for key, part, value in rows
            if part in sample_parts
        }
        expected = get_holdout_keys(labels)
        assert {
            key for key in assignments if assignments[key][index] == splits.TEST
        } == expected
        assert +Counter(split.sizes[splits.TEST]) == Counter(map(labels.get, expected))
        assert sum(split.sizes[splits.TRAIN].values()) == len(labels) - len(expected)


def test_rejects_samples_with_too_many_classes(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS part", "id % 100 AS label")
    with pytest.raises(ValueError, match="over 64 classes"):
        splits.holdouts_per_sample(df, "id", "part", [[0], [1]], "label")


@pytest.mark.parametrize("rows", [3, 378])
def test_nested_samples_are_prefixes_of_hash_order(spark, rows):
    samples = dict(
        splits.with_nested_samples(spark.range(rows), "id", "first").collect()
    )
    order = shuffle_keys(range(rows))
    for k in range(1, 11):
        assert {key for key in samples if samples[key] <= k} == set(
            order[: rows * k // 10]
        )


def test_random_split_rejects_duplicate_and_null_keys(spark):
    with pytest.raises(ValueError, match="share a key"):
        splits.split_random(spark.range(10).select(F.lit(1).alias("id")), "id")
    with pytest.raises(Exception, match="holds a null"):
        splits.split_random(table(spark, [(1,), (None,)], "id int"), "id")


def test_folds_are_assigned_round_robin_across_classes(spark):
    labels = {key: int(key % 3 == 0) for key in range(53)}
    order = sorted(shuffle_keys(labels), key=labels.get)
    folds_df = splits.with_folds(
        table(spark, labels.items(), "id int, y int"), "id", "y", "fold"
    )
    assert collect_sorted_rows(folds_df) == sorted(
        (key, labels[key], n % 5 + 1) for n, key in enumerate(order)
    )
