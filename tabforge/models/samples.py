"""Multiple samples of one DataFrame, such as nested subsets or cross-validation training sets."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.models.blocks import SAMPLE_COLUMN

PART_COL = "_part"


class Samples(NamedTuple):
    """Rows tagged with a part ID in ``PART_COL``, and the ``parts`` that make up each sample.

    A pass over all samples scans each row once, even when the samples overlap.
    """

    rows: DataFrame
    parts: Sequence[Collection[int]]

    @classmethod
    def of(cls, dfs: Sequence[DataFrame]) -> "Samples":
        """Create one sample per DataFrame."""
        tagged_dfs = (df.withColumn(PART_COL, F.lit(i)) for i, df in enumerate(dfs))
        return cls(
            reduce(DataFrame.unionByName, tagged_dfs), [[i] for i in range(len(dfs))]
        )

    @property
    def tables(self) -> list[DataFrame]:
        """One DataFrame per sample."""
        return [
            self.rows.filter(F.col(PART_COL).isin(*part_ids)) for part_ids in self.parts
        ]

    def filtered(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Samples":
        """Return a copy with ``filter_fn`` applied to the rows."""
        return self._replace(rows=filter_fn(self.rows))

    def stacked(self, columns: Sequence[Mapping[str, Column]]) -> DataFrame:
        """Emit each row once per sample it is in, with ``SAMPLE_COLUMN`` and that sample's columns."""
        projections = []
        for sample_no, (part_ids, sample_cols) in enumerate(
            zip(self.parts, columns, strict=True)
        ):
            fields = [value.alias(name) for name, value in sample_cols.items()]
            projection = F.struct(F.lit(sample_no).alias(SAMPLE_COLUMN), *fields)
            projections.append(F.when(F.col(PART_COL).isin(*part_ids), projection))
        exploded_df = self.rows.select(F.explode(F.array(*projections)).alias("view"))
        return exploded_df.filter(F.col("view").isNotNull()).select("view.*")
