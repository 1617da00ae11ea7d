"""Arithmetic on features, predictions and class probability arrays."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.functions.columns import ColumnOrName, col, finite, flag


def interaction(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two features, widening integers to bigint first to avoid overflow."""
    return F.lit(1).cast("bigint") * col(left) * col(right)


def row_mean(values: Iterable[ColumnOrName]) -> Column:
    """Return the mean of a row's finite values, or null if there are none."""
    finite_cols = [finite(value) for value in values]
    total = sum(F.coalesce(column, F.lit(0.0)) for column in finite_cols)
    return F.try_divide(total, sum(flag(column.isNotNull()) for column in finite_cols))


def residual(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return prediction minus label (positive for overestimates); null unless both are finite."""
    return finite(prediction) - finite(label)


def grade_bands(
    value: ColumnOrName, bands: Mapping[str, float], default: str
) -> Column:
    """Return the first grade, in the order given, whose threshold the value strictly exceeds."""
    matches = [
        F.when(finite(value) > threshold, grade) for grade, threshold in bands.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def relu(x: ColumnOrName) -> Column:
    """Return max(0, x), preserving nulls."""
    return F.when(col(x) <= 0, 0.0).otherwise(col(x))


def sigmoid(x: ColumnOrName) -> Column:
    """Apply the logistic function, which saturates at 0 and 1 for extreme x."""
    return 1 / (1 + F.exp(-col(x)))


def tanh(x: ColumnOrName) -> Column:
    """Return the hyperbolic tangent of x."""
    return F.tanh(col(x))


def leaky_relu(x: ColumnOrName, slope: float = 0.1) -> Column:
    """Return x if positive, else ``slope * x``."""
    return F.when(col(x) > 0, col(x)).otherwise(slope * col(x))


def elu(x: ColumnOrName, scale: float = 1.0) -> Column:
    """Return x if positive, else ``scale * (exp(x) - 1)``."""
    return F.when(col(x) > 0, col(x)).otherwise(scale * F.expm1(col(x)))


def predicted_label(probability: ColumnOrName) -> Column:
    """Return 1 if the positive-class probability exceeds 0.5, else 0, preserving nulls."""
    return (col(probability) > 0.5).cast("int")


def class_probability(
    probabilities: ColumnOrName, class_index: ColumnOrName | int
) -> Column:
    """Return the probability at a zero-based class index, or null if missing or non-finite."""
    index_col = F.lit(class_index) if isinstance(class_index, int) else col(class_index)
    return finite(F.get(col(probabilities), index_col))


def top_probability(probabilities: ColumnOrName) -> Column:
    """Return the largest finite probability, or null if there is none."""
    return F.array_max(F.transform(col(probabilities), finite))
