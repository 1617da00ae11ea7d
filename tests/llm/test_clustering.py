import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm.clustering import KMeans
from tests.llm.corpus import sort_rows
from tests.support import INF, NAN, get_physical_plan, save_and_load_model, table

KMEANS = KMeans(dimensions=3, clusters=4, rounds=4)
RANDOM_VECTORS = list(
    enumerate(np.random.default_rng(0).normal(size=(120, 3)).tolist())
)
INVALID_VECTORS = [
    None,
    [],
    [1.0, 2.0],
    [1.0] * 4,
    *[[1.0, x, 1.0] for x in (None, NAN, -INF, 1e300)],
]


def vectors(spark, rows, num_partitions=3):
    extra_columns = [
        f"'extra' AS {name}" for name in ("point", "cluster", "distance", "inertia")
    ]
    schema = "vec_id bigint, embedding array<double>"
    return table(spark, rows, schema, num_partitions).selectExpr("*", *extra_columns)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows):
    """Run standard k-means using Python's arbitrary-precision integers."""
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    sorted_by_hash = sorted(
        (vec_id is None, sha256(f"3:{vec_id}"), point) for vec_id, point in points
    )
    centroids = [point for *_, point in sorted_by_hash[: KMEANS.clusters]]

    def find_nearest_centroid(point):
        distances = [
            sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    def to_long_or_none(value):
        return value if value < 2**63 else None

    for _ in range(KMEANS.rounds):
        clusters = [
            [p for _, p in points if find_nearest_centroid(p)[0] == n]
            for n in range(len(centroids))
        ]
        means = [
            [sum(column) // len(members) for column in zip(*members)]
            for members in clusters
        ]
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    assignments = [(vec_id, *find_nearest_centroid(point)) for vec_id, point in points]
    return [
        (
            vec_id,
            cluster,
            to_long_or_none(distance),
            to_long_or_none(
                sum(
                    d
                    for _, assigned_cluster, d in assignments
                    if assigned_cluster == cluster
                )
            ),
            to_long_or_none(sum(d for *_, d in assignments)),
            sha256(",".join(map(str, centroids[cluster]))),
        )
        for vec_id, cluster, distance in assignments
    ]


@pytest.mark.parametrize(
    "rows",
    [
        RANDOM_VECTORS
        + [RANDOM_VECTORS[5]] * 60
        + [(None, [0.0, -0.0, -1e-9]), (7, [1.0, 1.0, 1.0])],
        [(n, [float(n % 2), 0.0, 0.0]) for n in range(9)] + [(9, [0.5, 0.0, 0.0])],
        RANDOM_VECTORS[:20] + [(20, [3e7, -3e7, 1.0])],
        [(n, [9e12 - n * 1e9, 9e12, -1.0]) for n in range(1_100)],
        [(None, [1.0, 2.0, 3.0]), (4, [3.0, 2.0, 1.0])],
        [],
    ],
    ids=["repeats", "ties", "outlier", "beyond 64 bits", "few", "none"],
)
def test_clusters_match_reference_implementation(spark, rows):
    result_df = KMEANS.cluster(
        vectors(spark, rows + list(enumerate(INVALID_VECTORS, start=5_000)))
    )
    assert sort_rows(result_df.collect()) == sort_rows(reference_kmeans(rows))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]


def test_empty_input_returns_no_clusters(spark):
    assert KMEANS.cluster(vectors(spark, [])).collect() == []


def test_saved_model_assigns_clusters_without_shuffle_or_python_udfs(spark, tmp_path):
    model = save_and_load_model(
        spark, KMEANS.fit(vectors(spark, RANDOM_VECTORS, 7)), tmp_path
    )
    assigned_df = model.transform(
        vectors(spark, RANDOM_VECTORS + [(None, vector) for vector in INVALID_VECTORS])
    )
    expected = [row[:3] for row in reference_kmeans(RANDOM_VECTORS)] + [
        (None, None, None)
    ] * len(INVALID_VECTORS)
    assert sort_rows(
        assigned_df.select("vec_id", "cluster", "distance").collect()
    ) == sort_rows(expected)
    assert assigned_df.first().point == "extra"
    new_df = spark.range(9).select(F.array("id", "id", "id").alias("embedding"))
    assert not re.search("Exchange|Python", get_physical_plan(model.transform(new_df)))
