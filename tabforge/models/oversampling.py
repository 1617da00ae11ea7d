"""Binary class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import col
from tabforge.models.base import feature_array
from tabforge.models.neighbours import nearest_neighbours
from tabforge.operators.joins import join_lookup
from tabforge.operators.ordering import with_rank
from tabforge.operators.relational import drop_missing
from tabforge.operators.scaling import StandardScaler
from tabforge.operators.splits import shuffle_token
from tabforge.runtime import checkpoint

IS_SYNTHETIC_COL = "is_synthetic"
SYNTHETIC_ROWS_PER_TASK = 1_000_000


def oversample(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return the complete rows of classes 0 and 1, oversampling class 1 up to the size of class 0.

    Class 1 rows are selected round-robin in order of their unique key, and each round pairs a row
    with the next of its ``k`` nearest neighbours in that class. Distances are Euclidean, on
    features standardised over both classes, with ties broken by lowest key. Synthetic row j is
    interpolated b/256 of the way to the neighbour, where b is the first byte of the MD5 of
    ``<seed>:<j>``. No rows are generated if class 1 has ``k`` or fewer rows or is not the minority.

    The output contains the key (null for synthetic rows), the features as doubles, the label and
    ``is_synthetic``.
    """
    valid_df = drop_missing(df, [*features, label]).filter(col(label).isin(0, 1))
    feature_cols = [col(name).cast("double") for name in features]
    key_cols = [] if key in features else [col(key)]
    original_df = valid_df.select(
        *key_cols, *feature_cols, col(label), F.lit(False).alias(IS_SYNTHETIC_COL)
    )
    n_majority, n_minority = valid_df.agg(
        *[F.count_if(col(label) == value) for value in (0, 1)]
    ).first()
    if not k < n_minority < n_majority:
        return original_df

    scales = StandardScaler(features).fit(valid_df).scales.values()
    minority_df = (
        valid_df.filter(col(label) == 1)
        .select(col(key), feature_array(features))
        .toDF("key", "x")
    )
    points = checkpoint(with_rank(minority_df, ["key"], "no", start=0))
    neighbours = nearest_neighbours(
        points, k, [scale.divisor / scale.unit for scale in scales]
    )

    spark = df.sparkSession
    n_synthetic = n_majority - n_minority
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_synthetic // SYNTHETIC_ROWS_PER_TASK
    )
    first_byte = F.conv(F.substring(shuffle_token("id", seed), 1, 2), 16, 10).cast(
        "int"
    )
    assignments = spark.range(0, n_synthetic, numPartitions=n_partitions).select(
        (F.col("id") % n_minority).alias("no"),
        F.expr(f"int(id div {n_minority} % {k} + 1)").alias("rank"),
        (first_byte / 256).alias("way"),
    )
    pairs = neighbours.join(points, "no").select("no", "rank", "x", "neighbour_x")
    start, end = F.col("x"), F.col("neighbour_x")
    interpolated = [
        start[i] + (end[i] - start[i]) * F.col("way") for i in range(len(features))
    ]
    synthetic_df = join_lookup(
        assignments, pairs, ["no", "rank"], "inner", salted=False
    ).select(*interpolated, F.lit(1).cast(df.schema[label].dataType), F.lit(True))
    return original_df.unionByName(
        synthetic_df.toDF(*features, label, IS_SYNTHETIC_COL), allowMissingColumns=True
    )
