import re
import tracemalloc

import numpy as np
import pytest

from tabforge.models import kdtree, neighbours
from tabforge.models.neighbours import nearest_neighbours
from tabforge.models.oversampling import oversample
from tabforge.models.records import records
from tests.local_models import find_nearest_neighbours, generate_smote_rows
from tests.support import (
    NAN,
    create_df_from_arrays,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

RNG = np.random.default_rng(8)
UNITS = [0.3, 1.0, 7.0]
FEATURES = ["x0", "x1", "x2"]


@pytest.mark.parametrize(
    "x",
    [
        RNG.standard_cauchy((1_500, 3)),
        RNG.permutation(np.vstack([RNG.integers(0, 8, (800, 3)), np.ones((400, 3))])),
        RNG.normal(size=(3, 3)),
        np.empty((0, 3)),
    ],
    ids=["outliers", "ties and copies", "few", "none"],
)
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, x):
    monkeypatch.setattr(neighbours, "MIN_REGION_ROWS", 4)
    monkeypatch.setattr(kdtree, "POINTS_PER_LEAF", 6)
    points_df = table(spark, enumerate(x.tolist()), "no bigint, x array<double>")
    neighbours_df = nearest_neighbours(points_df, 4, UNITS)
    expected = [
        (point_id, rank, neighbour_id, x[neighbour_id].tolist())
        for point_id, neighbour_ids in enumerate(find_nearest_neighbours(x, 4, UNITS))
        for rank, neighbour_id in enumerate(neighbour_ids, start=1)
    ]
    assert collect_sorted_rows(neighbours_df.drop("distance")) == expected
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(neighbours_df))


def test_kdtree_search_has_bounded_peak_memory():
    points = records(
        no=np.arange(6_000), x=np.random.default_rng(3).normal(size=(6_000, 7))
    )
    tracemalloc.start()
    try:
        _, indices = kdtree.nearest(
            points, points, np.full(6_000, np.inf), 5, np.ones(7)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    squared_distances = ((points["x"][::100, None] - points["x"]) ** 2).sum(axis=2)
    assert (indices[::100] == squared_distances.argsort(axis=1)[:, 1:6]).all()
    assert peak_bytes < 20 * 2**20


def test_synthetic_rows_match_reference_smote(spark):
    x = np.column_stack(
        [RNG.integers(0, 50, 400), RNG.normal(size=400), np.full(400, 3)]
    )
    y = 1 * (RNG.random(400) < 0.1)
    df = create_df_from_arrays(
        spark, np.vstack([x, [[NAN, 0, 0], [0, 0, 0]]]), np.append(y, [1, -1])
    )
    pdf = oversample(df, "id", FEATURES, "y").toPandas()
    original_pdf = pdf[~pdf.is_synthetic].sort_values("id")
    synthetic_pdf = pdf[pdf.is_synthetic]
    assert (original_pdf[FEATURES] == x).all(axis=None) and (original_pdf.y == y).all()
    assert pdf.y.mean() == 0.5 and synthetic_pdf.id.isna().all()
    assert sorted(synthetic_pdf[FEATURES].values.tolist()) == sorted(
        generate_smote_rows(x, y).tolist()
    )


@pytest.mark.parametrize("n_rare", [0, 5, 10, 15])
def test_skips_oversampling_when_minority_is_too_small_or_classes_are_balanced(
    spark, n_rare
):
    df = create_df_from_arrays(
        spark, RNG.normal(size=(20, 3)), 1 * (np.arange(20) < n_rare)
    )
    counts_df = oversample(df, "id", FEATURES, "y").groupBy("is_synthetic").count()
    assert collect_sorted_rows(counts_df) == [(False, 20)]
