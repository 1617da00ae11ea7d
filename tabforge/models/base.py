"""Base classes and shared helpers for estimators and fitted models."""

from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

import tabforge
from tabforge.functions.columns import col, finite
from tabforge.functions.numeric import predicted_label
from tabforge.operators.relational import drop_missing
from tabforge.runtime import create_small_df
from tabforge.stages import PortableStage, Stage

PREDICTION = "prediction"
PROBABILITY = "probability"
PREDICTED_LABEL = "predicted_label"

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tabforge)


class NoTrainingRows(ValueError):
    """Raised when the training data contains no valid rows."""

    def __init__(self) -> None:
        super().__init__("no row has all features and a usable label")


@dataclass(eq=False)
class Learner(Stage):
    """Base class for estimators that train on named numeric feature columns.

    If the valid row count per class is known, provide it as ``class_sizes`` to avoid an extra scan.
    """

    features: Sequence[str]
    label: str
    class_sizes: Mapping | None = field(default=None, kw_only=True)
    is_classifier: ClassVar[bool]

    def _sizes_of_classes(self, df: DataFrame) -> dict:
        sizes = self.class_sizes or dict(df.groupBy(col(self.label)).count().collect())
        if not any(sizes.values()):
            raise NoTrainingRows()
        return {class_label: size for class_label, size in sizes.items() if size}

    def _complete_rows(self, df: DataFrame) -> DataFrame:
        return drop_missing(df, [*self.features, self.label])

    def _two_class_rows(self, df: DataFrame) -> DataFrame:
        return self._complete_rows(df).filter(col(self.label).isin(0, 1))

    def _usable_rows(self, df: DataFrame) -> DataFrame:
        return (
            self._two_class_rows(df) if self.is_classifier else self._complete_rows(df)
        )


class Predictor(PortableStage):
    """Base class for fitted models that output one numeric score per row."""

    is_classifier: bool

    @abstractmethod
    def score(self) -> Column:
        """Return the predicted value, or the probability of class 1 for a classifier."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_score(df, self.score(), self.is_classifier)


def with_score(df: DataFrame, score: Column, is_classifier: bool) -> DataFrame:
    """Add a regressor's prediction, or a classifier's probability and predicted label."""
    if not is_classifier:
        return df.withColumn(PREDICTION, score)
    scored_df = df.withColumn(PROBABILITY, score)
    return scored_df.withColumn(PREDICTED_LABEL, predicted_label(PROBABILITY))


def feature_array(features: Sequence[str]) -> Column:
    """Assemble features into an array of doubles, normalising -0.0 to 0.0.

    Expects rows with no missing features.
    """
    return F.array(*[col(name).cast("double") + 0 for name in features])


def batch_score(
    features: Sequence[str], predict: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Score rows with an Arrow UDF that calls ``predict`` on each batch's feature matrix."""

    def score(*columns: pa.Array) -> pa.Array:
        matrix = feature_matrix(columns)
        return pa.array(
            predict(np.nan_to_num(matrix)), mask=np.isnan(matrix).any(axis=1)
        )

    return F.arrow_udf(score, DoubleType())(*[finite(name) for name in features])


def feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns of doubles into a rows-by-features matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def importance_table(
    spark: SparkSession, features: Sequence[str], importances: Sequence[float]
) -> DataFrame:
    """Create a DataFrame with one ``feature, importance`` row per feature."""
    rows = zip(features, map(float, importances), strict=True)
    return create_small_df(spark, rows, "feature string, importance double")
