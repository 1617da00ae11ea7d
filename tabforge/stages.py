"""Base classes for pipeline stages, and model persistence.

Stages are dataclasses that extend ``pyspark.ml``'s ``Estimator`` and ``Model``, so they compose
with each other and with MLlib's own stages in a ``Pipeline``.
"""

import json
from collections.abc import Iterable
from dataclasses import fields
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from tabforge.runtime import run_concurrently


class Stage(Estimator):
    """Base class for estimators. Holds the parameters that ``fit`` uses to build a fitted stage."""

    def __post_init__(self) -> None:
        super().__init__()


class FittedStage(Model):
    """Base class for fitted models. ``transform`` applies the learned state to any DataFrame."""

    def __post_init__(self) -> None:
        super().__init__()


class PortableStage(FittedStage):
    """A fitted stage that can be saved. Stages holding only plain values also support streaming.

    ``long_field`` may name a list field, such as an ensemble's trees, to serialize item by item.
    """

    kinds: ClassVar[dict[str, type]] = {}
    long_field: ClassVar[str | None] = None

    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        PortableStage.kinds[cls.__name__] = cls


def fit_all(df: DataFrame, stages: Iterable[Estimator]) -> list[Model]:
    """Fit independent stages concurrently on the same DataFrame."""
    return run_concurrently(
        df.sparkSession, *[partial(stage.fit, df) for stage in stages]
    )


def save_model(
    spark: SparkSession, model: Transformer, path: str, mode: str = "errorifexists"
) -> None:
    """Save a ``PortableStage``, or a ``PipelineModel`` of them, as JSON Lines.

    Writes one line per stage and one per item of its ``long_field``. Each line records its
    position in ``place``. DataFrame fields are written as Parquet in subdirectories of ``path``.
    """
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    lines, tables = [], {}
    for stage_idx, stage in enumerate(stages):
        if not isinstance(stage, PortableStage):
            raise TypeError(f"{type(stage).__name__} is not a portable stage")
        state = {field.name: getattr(stage, field.name) for field in fields(stage)}
        items = state.pop(stage.long_field, [])
        df_fields = [
            name for name, value in state.items() if isinstance(value, DataFrame)
        ]
        tables |= {
            _table_path(path, stage_idx, name): state.pop(name) for name in df_fields
        }
        cls_name = type(stage).__name__
        lines.append(
            {
                "place": [stage_idx],
                "kind": cls_name,
                "state": state,
                "tables": df_fields,
            }
        )
        lines += [
            {"place": [stage_idx, i], "item": item} for i, item in enumerate(items)
        ]
    json_lines = pa.chunked_array(
        [[json.dumps(line, default=np.ndarray.tolist)] for line in lines]
    )
    spark.createDataFrame(pa.table({"value": json_lines})).write.mode(mode).text(path)
    for table_dir, df in tables.items():
        df.write.mode(mode).parquet(table_dir)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model saved by :func:`save_model`."""
    lines = (json.loads(row.value) for row in spark.read.text(path).toLocalIterator())
    stages = []
    for stage_idx, (header, *item_lines) in groupby(
        sorted(lines, key=itemgetter("place")), _stage_no
    ):
        stage_cls = PortableStage.kinds[header["kind"]]
        items = (
            {stage_cls.long_field: [line["item"] for line in item_lines]}
            if stage_cls.long_field
            else {}
        )
        df_fields = header.get("tables", [])
        tables = {
            name: spark.read.parquet(_table_path(path, stage_idx, name))
            for name in df_fields
        }
        stages.append(stage_cls(**header["state"], **items, **tables))
    return PipelineModel(stages)


def _table_path(path: str, stage_idx: int, name: str) -> str:
    return f"{path}/stage-{stage_idx}-{name}.parquet"


def _stage_no(line: dict) -> int:
    return line["place"][0]
