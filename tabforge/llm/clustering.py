"""Lloyd's k-means on integer-quantized vectors, using only built-in Spark expressions.

Integer arithmetic is exact, so the clusters do not depend on partitioning, retries or summation
order. Centroids are embedded in the plan as literal arrays: ``zip_with`` and ``aggregate`` compute
a vector's distance to each, and ``array_min`` over structs selects the nearest. Each iteration is
one aggregation with a sum per component, so it shuffles one row per cluster and task and never the
input vectors.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.documents import bind, compute_once, with_struct_fields
from tabforge.runtime import checkpoint, temporary_table
from tabforge.stages import PortableStage, Stage

# Squared distances between integers up to this magnitude fit in decimal(38, 0), for vectors of up
# to 250,000 components.
MAX_COMPONENT = 10**16
WIDE_DECIMAL_TYPE = "decimal(38, 0)"
LONG_LIMIT = 2**63


@dataclass(eq=False)
class Centroids(PortableStage):
    """Fitted centroids, in units of ``1 / scale``.

    ``transform`` reads only ``embedding`` and appends the nearest ``cluster`` and the squared
    ``distance`` to it, replacing existing columns with those names. Both are null for vectors that
    :class:`KMeans` would exclude, and for all vectors if there are no centroids.
    """

    centroids: Sequence[Sequence[int]]
    dimensions: int
    scale: int

    @property
    def digests(self) -> list[str]:
        """The SHA-256 digest of each centroid, serialized as comma-separated decimal integers."""
        serialized = (",".join(map(str, centroid)) for centroid in self.centroids)
        return [hashlib.sha256(text.encode()).hexdigest() for text in serialized]

    def nearest(self, point: Column) -> Column:
        """Return the nearest ``cluster`` and its ``distance``, breaking ties by lowest cluster id.

        Distances are computed as bigint when they cannot overflow, and as decimals otherwise.
        """
        if not self.centroids:
            return F.lit(None).cast(
                f"struct<distance: {WIDE_DECIMAL_TYPE}, cluster: int>"
            )
        max_abs = max(abs(value) for centroid in self.centroids for value in centroid)
        safe_limit = int((LONG_LIMIT / self.dimensions) ** 0.5) - 1 - max_abs
        fits_long = _max_abs_component(point) <= safe_limit
        return F.when(fits_long, self._nearest(point, "bigint")).when(
            ~fits_long, self._nearest(point, WIDE_DECIMAL_TYPE)
        )

    def _nearest(self, point: Column, dtype: str) -> Column:
        def score_centroid(centroid: Column, cluster_id: Column) -> Column:
            diffs = F.zip_with(point, centroid, lambda x, y: (x - y).cast(dtype))
            distance = F.aggregate(
                diffs, F.lit(0).cast(dtype), lambda acc, diff: acc + diff * diff
            )
            return F.struct(distance.alias("distance"), cluster_id.alias("cluster"))

        # Spark constant-folds this, so plans stay small and iterations reuse the generated code.
        centroids = F.from_json(
            F.lit(json.dumps(self.centroids)), "array<array<bigint>>"
        )
        return F.array_min(F.transform(centroids, score_centroid))

    def _transform(self, vectors: DataFrame) -> DataFrame:
        nearest = bind(_quantize_embedding(self.dimensions, self.scale), self.nearest)
        return with_struct_fields(
            vectors, nearest.try_cast("struct<distance: bigint, cluster: int>")
        )


@dataclass(eq=False)
class KMeans(Stage):
    """Clusters the ``embedding`` of each ``vec_id``, quantizing components as floor(scale * x).

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Null
    ids sort last, and duplicate ids are ordered by vector. Each iteration updates a centroid to the
    floored mean of its assigned vectors. The centroid of an empty cluster is left unchanged.

    A vector is excluded if it is null, its length differs from ``dimensions``, or any component is
    null, non-finite, or exceeds ``MAX_COMPONENT`` in magnitude after scaling. Rows are not
    deduplicated. With fewer vectors than ``clusters``, each gets its own centroid, and empty input
    produces an empty result. No other columns are read.
    """

    dimensions: int
    clusters: int = 8
    rounds: int = 10
    scale: int = 1_024
    seed: int = 3

    def cluster(self, vectors: DataFrame) -> DataFrame:
        """Fit the model and return ``vec_id``, ``cluster`` and squared ``distance`` per valid row.

        ``cluster_inertia`` and ``inertia`` sum the distances over the cluster and over all rows,
        and ``centroid_sha256`` identifies the centroid. Values that overflow bigint are null.
        """
        with temporary_table(self._points(vectors)) as points:
            model = self._fit_points(points)
            nearest = F.inline(F.array(model.nearest(F.col("point"))))
            assignments = checkpoint(points.select("vec_id", nearest))
        distance_sums = dict(
            assignments.groupBy("cluster").agg(F.try_sum("distance")).collect()
        )
        inertias = [
            distance_sums.get(cluster_id, 0)
            for cluster_id in range(len(model.centroids))
        ]
        total_inertia = None if None in inertias else sum(map(int, inertias))
        return assignments.select(
            "vec_id",
            "cluster",
            F.col("distance").try_cast("bigint"),
            F.array(*map(_long_literal, inertias or [0]))[F.col("cluster")].alias(
                "cluster_inertia"
            ),
            _long_literal(total_inertia).alias("inertia"),
            F.lit(model.digests)
            .cast("array<string>")[F.col("cluster")]
            .alias("centroid_sha256"),
        )

    def _fit(self, vectors: DataFrame) -> Centroids:
        with temporary_table(self._points(vectors)) as points:
            return self._fit_points(points)

    def _points(self, vectors: DataFrame) -> DataFrame:
        point = compute_once(_quantize_embedding(self.dimensions, self.scale)).alias(
            "point"
        )
        return vectors.select("vec_id", point).filter(F.col("point").isNotNull())

    def _fit_points(self, points: DataFrame) -> Centroids:
        id_hash = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("vec_id").cast("string")), 256
        )
        initial_rows = points.orderBy(id_hash.asc_nulls_last(), "point").take(
            self.clusters
        )
        model = Centroids(
            [row.point for row in initial_rows], self.dimensions, self.scale
        )
        n_points, max_abs = points.agg(
            F.count("*"), F.max(_max_abs_component(F.col("point")))
        ).first()
        dtype = (
            "bigint" if n_points * (max_abs or 0) < LONG_LIMIT else WIDE_DECIMAL_TYPE
        )
        sum_exprs = [
            F.expr(f"sum(CAST(point[{i}] AS {dtype}))") for i in range(self.dimensions)
        ]
        for _ in range(self.rounds):
            cluster = model.nearest(F.col("point"))["cluster"].alias("cluster")
            by_cluster = points.select("point", cluster).groupBy("cluster")
            new_centroids = list(model.centroids)
            for cluster_id, size, *totals in by_cluster.agg(
                F.count("*"), *sum_exprs
            ).collect():
                new_centroids[cluster_id] = [int(total) // size for total in totals]
            if new_centroids == model.centroids:
                break
            model = Centroids(new_centroids, self.dimensions, self.scale)
        return model


def _quantize_embedding(dimensions: int, scale: int) -> Column:
    """Quantize ``embedding`` to integers, returning null for invalid vectors."""
    vector = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so one comparison rules out both.
    in_range = F.forall(vector, lambda x: F.abs(x * scale) <= MAX_COMPONENT)
    is_valid = (F.array_size(vector) == dimensions) & in_range
    return F.when(is_valid, F.transform(vector, lambda x: F.floor(x * scale)))


def _max_abs_component(point: Column) -> Column:
    return F.greatest(F.array_max(point), -F.array_min(point))


def _long_literal(value: int | None) -> Column:
    return F.lit(None if value is None or value >= LONG_LIMIT else int(value)).cast(
        "bigint"
    )
