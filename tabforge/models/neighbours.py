"""Exact k-nearest-neighbour self-join that avoids an all-pairs comparison.

A k-d tree partitions the feature space into regions with roughly equal row counts. A row's
neighbours within its home region give an upper bound on its search radius, so only regions within
that radius are searched. The tree is built from a bounded sample, which affects load balancing but
never the result.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.models.kdtree import NO_NEIGHBOUR, KdTree, nearest
from tabforge.models.records import records
from tabforge.operators.joins import join_lookup
from tabforge.runtime import checkpoint

# Region count and size both scale with the square root of the row count, starting from a single
# region of MIN_REGION_ROWS rows. The count is capped at MAX_REGIONS.
MIN_REGION_ROWS, MAX_REGIONS = 100, 20_000
SAMPLES_PER_REGION = 32

REGION_QUERY_SCHEMA = (
    "region bigint, is_home boolean, reach double, no bigint, x array<double>"
)
NEIGHBOURS_SCHEMA = (
    "no bigint, distance double, neighbour_no bigint, neighbour_x array<double>"
)


def nearest_neighbours(points: DataFrame, k: int, scales: Sequence[float]) -> DataFrame:
    """Return each row's ``k`` nearest neighbours, or all other rows if there are fewer than ``k``.

    ``points`` must have a unique integer ID ``no`` and an array ``x`` of finite doubles. It is
    scanned several times and may contain any number of duplicate vectors. Differences in each
    feature are divided by the corresponding entry of ``scales``.

    The output columns are ``no``, a 1-based ``rank``, the squared ``distance``, ``neighbour_no``
    and ``neighbour_x``. Ties are broken by lowest ID.
    """
    # Only the first k + 1 duplicates of a vector can be neighbours. Any further duplicates have
    # the same neighbours as the last of those.
    duplicate_rank = (
        F.row_number().over(Window.partitionBy("x").orderBy("no")).alias("copy_no")
    )
    candidates = checkpoint(
        points.select("no", "x", duplicate_rank).filter(F.col("copy_no") <= k + 1)
    )
    n_candidates, max_duplicates = candidates.agg(
        F.count("*"), F.max("copy_no")
    ).first()
    regions = _build_region_tree(candidates, n_candidates, np.array(scales, float))

    region_udf = F.arrow_udf(
        lambda x: pa.array(regions.tree.leaves(_to_matrix(x, len(scales)))), "bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("no").orderBy("distance", "neighbour_no")
    )
    neighbours = (
        candidates.select(
            region_udf("x").alias("region"), F.col("no").cast("bigint"), "x"
        )
        .groupBy("region")
        .applyInArrow(_make_query_planner(regions, k), REGION_QUERY_SCHEMA)
        .groupBy("region")
        .applyInArrow(_make_neighbour_search(regions.units, k), NEIGHBOURS_SCHEMA)
        .select("no", rank.alias("rank"), "distance", "neighbour_no", "neighbour_x")
        .filter(F.col("rank") <= k)
    )
    if max_duplicates != k + 1:
        return neighbours
    last_duplicates = candidates.filter(F.col("copy_no") == k + 1).select(
        "x", F.col("no").alias("last")
    )
    shared_neighbours = (
        candidates.join(last_duplicates, "x")
        .groupBy("x", "last")
        .agg(F.slice(F.sort_array(F.collect_list("no")), 1, k).alias("firsts"))
    )
    duplicate_pairs = (
        join_lookup(points.select("no", "x"), shared_neighbours, ["x"], "inner")
        .filter("no > last")
        .select("no", "x", F.posexplode("firsts").alias("place", "neighbour_no"))
    )
    return neighbours.union(
        duplicate_pairs.select(
            "no", F.col("place") + 1, F.lit(0.0), "neighbour_no", "x"
        )
    )


def _build_region_tree(points: DataFrame, n_points: int, scales: np.ndarray) -> KdTree:
    sample_size = SAMPLES_PER_REGION * min(
        math.isqrt(n_points // MIN_REGION_ROWS) + 1, MAX_REGIONS
    )
    sample = (
        points.filter(F.pmod(F.xxhash64("no"), max(n_points, 1)) < sample_size)
        .select("x")
        .toArrow()
    )
    return KdTree.of(
        _to_matrix(sample["x"].combine_chunks(), len(scales)),
        scales,
        SAMPLES_PER_REGION,
    )


def _to_matrix(vectors: pa.Array, n_features: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, n_features)


def _points(table: pa.Table, n_features: int) -> np.ndarray:
    return records(
        no=table["no"].to_numpy(), x=_to_matrix(table["x"].combine_chunks(), n_features)
    )


def _make_query_planner(regions: KdTree, k: int) -> Callable:
    def plan_queries(region: pa.Table) -> pa.Table:
        region = region.sort_by("no")
        points = _points(region, len(regions.units))
        initial_radii = np.full(len(region), np.inf)
        radii = nearest(points, points, initial_radii, k, regions.units)[0][:, -1]
        point_indices, region_ids = regions.within(points["x"], radii)
        columns = {
            "region": region_ids,
            "is_home": region_ids == region["region"][0].as_py(),
        }
        point_columns = {name: region[name].take(point_indices) for name in ("no", "x")}
        return pa.table(columns | {"reach": radii[point_indices]} | point_columns)

    return plan_queries


def _make_neighbour_search(scales: np.ndarray, k: int) -> Callable:
    def search_region(queries: pa.Table) -> pa.Table:
        candidates = queries.filter(queries["is_home"]).sort_by("no")
        query_points, points = (
            _points(table, len(scales)) for table in (queries, candidates)
        )
        distances, indices = nearest(
            query_points, points, queries["reach"].to_numpy(), k, scales
        )
        is_found = indices != NO_NEIGHBOUR
        neighbours = candidates.take(indices[is_found])
        columns = [
            query_points["no"][np.nonzero(is_found)[0]],
            distances[is_found],
            neighbours["no"],
            neighbours["x"],
        ]
        return pa.table(columns, ["no", "distance", "neighbour_no", "neighbour_x"])

    return search_region
