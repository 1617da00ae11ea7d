from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabforge.llm.embedding_dedup import (
    EmbeddingDedup,
    Tile,
    TileComparison,
    principal_axes,
)
from tabforge.operators import windows
from tests.llm.corpus import min_id_per_component, sort_rows
from tests.support import INF, NAN, table

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vector):
    """Return the L2-normalized vector, or None if it is null, empty, all zeros or non-finite."""
    values = np.array(vector or [], float)
    if not (values.any() and np.isfinite(values).all()):
        return None
    values /= np.abs(values).max()
    return values / np.linalg.norm(values)


def members(vectors):
    return [
        dict(node=n, copies=1, earlier=[], vector=list(v))
        for n, v in enumerate(vectors)
    ]


def brute_force_dedup(rows):
    ids = [row[0] for row in rows]
    unit_vectors = [unit(row[1]) for row in rows]
    valid_indices = [
        n
        for n, row in enumerate(rows)
        if unit_vectors[n] is not None and row[2] is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        and unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = min_id_per_component(ids, edges)
    return [
        (ids[n], degrees[n], component_id, component_id == ids[n])
        for n, component_id in enumerate(component_ids)
    ]


def test_degrees_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(windows, "MIN_SLICED_ROWS", 100)
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(250, 12)) * 0.75 ** np.arange(12)
    cluster = rng.normal(size=12) + 0.15 * rng.normal(size=(80, 12))
    arc = [[np.cos(angle), np.sin(angle)] for angle in np.arange(0, 3, 0.3)]
    vectors = [*scattered.tolist(), *cluster.tolist(), *[cluster[0].tolist()] * 40]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(n, vector, n % 5 // 4) for n, vector in zip(ids, vectors)]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1e300, 0.0],
        [1e-300, -0.0],
    ]
    rows += [(1000 + n, vector, 0) for n, vector in enumerate(arc + edge_cases * 2)]
    rows += [
        rows[0],
        (None, vectors[1], rows[1][2]),
        (2000, arc[0], None),
        (2001, arc[0], None),
    ]
    embeddings_df = table(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS id", "3 AS kept"
    )
    actual = (
        EmbeddingDedup(tile_size=30, axes_per_step=3).classes(embeddings_df).collect()
    )
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows))


def test_approximate_index_has_high_recall_without_duplicate_or_false_edges(spark):
    rng = np.random.default_rng(5)
    bases, orthogonals = np.linalg.qr(rng.normal(size=(500, 64, 2))).Q.transpose(
        2, 0, 1
    )
    cosines = np.where(np.arange(500) < 400, 0.931, 0.929)[:, None]
    near_duplicates = rng.normal(size=64) + 0.1 * rng.normal(size=(500, 64))
    vectors = np.vstack(
        [
            bases,
            cosines * bases + np.sqrt(1 - cosines**2) * orthogonals,
            near_duplicates,
        ]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    rows += [
        (2_000 + n, vector, 1) for n, vector in enumerate(near_duplicates[:9].tolist())
    ]
    embeddings_df = table(spark, rows, SCHEMA)
    expected = np.array(brute_force_dedup(rows))
    dedup = EmbeddingDedup(vectors_per_cell=5, tile_size=200, exact=False)
    actual = np.array(sorted(dedup.classes(embeddings_df).collect()))
    assert (actual[1_000:] == expected[1_000:]).all() and (
        actual[:, 1] <= expected[:, 1]
    ).all()
    assert actual[:1_000, 1].sum() >= 0.98 * expected[:1_000, 1].sum() > 0
    assert (
        sorted(replace(dedup, exact=True).classes(embeddings_df).collect()) == expected
    ).all()


def test_search_is_exact_by_default_for_label_large_enough_to_index(spark):
    rng = np.random.default_rng(9)
    bases, orthogonals = np.linalg.qr(rng.normal(size=(150, 64, 2))).Q.transpose(
        2, 0, 1
    )
    vectors = np.vstack([bases, 0.931 * bases + np.sqrt(1 - 0.931**2) * orthogonals])
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    dedup = EmbeddingDedup(vectors_per_cell=5, probes=1, tile_size=100)
    actual = dedup.classes(table(spark, rows, SCHEMA)).collect()
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows))


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0, 0, 0], 7),
        (2, [1.0, 1, 1, 1], 7),
        (3, [1.0, -1, -1, -1.000000001], 7),
    ]
    actual = (
        EmbeddingDedup(min_cosine=0.5).classes(table(spark, rows, SCHEMA)).collect()
    )
    assert sort_rows(actual) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_empty_input_returns_no_components(spark):
    assert EmbeddingDedup().classes(table(spark, [], SCHEMA)).collect() == []


def test_dominant_axis_is_first_and_bound_prunes_dissimilar_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(200, 32)) * np.where(
        np.arange(32) == 9, 2, 1
    )
    vectors[150] = 3 * vectors[20] + 0.01
    rows = [(32, vector) for vector in vectors]
    axes = principal_axes(table(spark, rows, "length int, vector array<double>"))
    assert abs(axes[9, 0]) == pytest.approx(1, abs=0.1)
    tile = Tile.of(pa.array(members(vectors)), axes)
    all_indices = np.arange(200)
    rows, columns = TileComparison(axes, 0.93, 8).survivors(
        tile, all_indices, tile, all_indices
    )
    assert rows.tolist() == columns.tolist() == [20, 150]


def compare_tile(vectors, axes_per_step):
    """Compare the vectors as a single tile using random axes and return the output columns."""
    tiles = pa.array([members(vectors), None])
    batch = pa.record_batch({"members": tiles[:1], "others": tiles[1:]})
    axes = np.linalg.qr(np.random.default_rng(2).normal(size=2 * [len(vectors[0])])).Q
    (result_batch,) = TileComparison(axes, 0.93, axes_per_step).compare([batch])
    return result_batch.to_pydict()


@pytest.mark.parametrize("axes_per_step", [1, 16])
def test_single_precision_bounds_keep_pairs_just_above_threshold(axes_per_step):
    bases, orthogonals = np.split(np.eye(400), 2)
    cosines = 0.93 + np.where(np.arange(200) % 2, -1e-12, 1e-12)[:, None]
    neighbors = cosines * bases + np.sqrt(1 - cosines**2) * orthogonals
    actual = compare_tile(np.vstack([bases, neighbors]), axes_per_step)
    assert actual["a"] == list(range(0, 400, 2))
    assert actual["b"] == 2 * list(range(0, 200, 2))


def test_chain_spanning_multiple_row_blocks_forms_one_component():
    shifts = np.random.default_rng(3).permutation(300)
    vectors = [np.roll(np.arange(320) < 20, shift).astype(float) for shift in shifts]
    actual = compare_tile(vectors, 16)
    assert actual["n"] == [1 if shift in (0, 299) else 2 for shift in shifts]
    assert set(actual["b"]) == {0}
