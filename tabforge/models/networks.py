"""Neural networks with ReLU layers, Adam and early stopping, none of which MLlib's perceptron has.

Each epoch runs as one Spark job. Rows are hash-partitioned by key across a fixed number of model
replicas. Each replica streams its partition, whatever its size, and the replicas are then averaged,
weighted by row count (federated averaging; McMahan et al., 2017). A single replica is therefore
equivalent to standard Adam. The same job validates the previous epoch's averaged model and can
train several networks at once. Features should be standardised.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import col, finite
from tabforge.functions.numeric import sigmoid
from tabforge.models.backprop import (
    TrainingConfig,
    train_minibatches,
    forward,
    initial_parameters,
    unpack_layers,
)
from tabforge.models.base import Learner, Predictor, batch_score
from tabforge.models.blocks import Block, BlockDataset, sample_sizes
from tabforge.models.samples import PART_COL, Samples
from tabforge.operators.splits import TEST, holdouts_per_sample
from tabforge.runtime import create_small_df

log = logging.getLogger(__name__)

COPIES_SETTING = "spark.tabforge.network.copies"
DEFAULT_COPIES = 4
# At this many rows per replica, an epoch takes about a minute.
ROWS_PER_REPLICA_WARNING_THRESHOLD = 10_000_000
# Shuffle buffer size. Replicas read rows in hash order and reshuffle each buffer every epoch.
SHUFFLED_ROWS = 100_000


@dataclass(eq=False)
class Network(Predictor):
    """A fitted network with its per-epoch training losses and validation scores.

    Regressors are trained on a standardised label; ``center`` and ``spread`` convert predictions
    back to the original scale.
    """

    features: Sequence[str]
    widths: Sequence[int]
    parameters: Sequence[float]
    is_classifier: bool
    center: float
    spread: float
    losses: Sequence[float]
    validation_scores: Sequence[float]

    def score(self) -> Column:
        layers = unpack_layers(np.asarray(self.parameters), self.widths)
        output = batch_score(self.features, partial(_deterministic_output, layers))
        return (
            sigmoid(output)
            if self.is_classifier
            else output * self.spread + self.center
        )

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per epoch; ``is_best`` marks the epoch whose weights the model uses."""
        scores = self.validation_scores
        best_epoch = scores.index(max(scores)) if scores else len(self.losses) - 1
        rows = [
            (epoch + 1, loss, scores[epoch] if scores else None, epoch == best_epoch)
            for epoch, loss in enumerate(self.losses)
        ]
        schema = (
            "epoch int, train_loss double, validation_score double, is_best boolean"
        )
        return create_small_df(spark, rows, schema)

    def layer_shapes(self, spark: SparkSession) -> DataFrame:
        """Return the weight matrix shape and bias count of each layer."""
        rows = [
            (n, *shape, shape[1])
            for n, shape in enumerate(pairwise(self.widths), start=1)
        ]
        return create_small_df(
            spark, rows, "layer_no int, n_inputs int, n_outputs int, n_biases int"
        )


class _ReplicaSpec(NamedTuple):
    """The architecture, sample index and state a Spark task needs to train one network."""

    widths: Sequence[int]
    sample_no: int
    state: np.ndarray
    steps: int = 0


@dataclass
class _TrainingState:
    """Training history and early stopping state for one network."""

    replica: _ReplicaSpec
    best_parameters: np.ndarray | None = None
    losses: list[float] = field(default_factory=list)
    validation_scores: list[float] = field(default_factory=list)
    best: float = -math.inf
    stalled_for: int = 0

    def record(self, score: float, tolerance: float) -> bool:
        """Record an epoch's score, and return whether it is the best so far."""
        self.stalled_for = 0 if score >= self.best + tolerance else self.stalled_for + 1
        is_best, self.best = score > self.best, max(score, self.best)
        return is_best


@dataclass(eq=False, kw_only=True)
class _NetworkLearner(Learner):
    """Base learner for data-parallel network training with early stopping.

    Training stops when more than ``patience`` consecutive epochs improve by less than
    ``tolerance``. If ``validation`` is non-zero, that fraction of rows is held out for scoring and
    the best epoch's weights are kept. Otherwise the training loss is monitored and the last
    epoch's weights are kept. ``key`` must be unique.

    ``copies`` is the number of replicas trained in parallel tasks. Increase it for larger tables,
    but leave each replica at least a few thousand rows. It defaults to the session's
    ``COPIES_SETTING``, falling back to ``DEFAULT_COPIES``. The fitted model depends on the replica
    count, but not on the cluster or storage layout.
    """

    key: str
    hidden: Sequence[int]
    l2: float = 0.001
    batch_size: int = 32
    step_size: float = 0.001
    max_epochs: int = 500
    validation: float = 0.2
    patience: int = 10
    tolerance: float = 0.0001
    copies: int | None = None
    seed: int = 42

    def fit_samples(self, samples: Samples) -> list[Network]:
        """Fit an independent network on each sample."""
        return self._train(
            samples, [(self.hidden, i) for i in range(len(samples.parts))]
        )

    def fit_layouts(
        self, df: DataFrame, layouts: Sequence[Sequence[int]]
    ) -> list[Network]:
        """Fit one network per hidden layer configuration."""
        return self._train(Samples.of([df]), [(hidden, 0) for hidden in layouts])

    def _fit(self, df: DataFrame) -> Network:
        return self.fit_samples(Samples.of([df]))[0]

    def _train(
        self, samples: Samples, variants: Sequence[tuple[Sequence[int], int]]
    ) -> list[Network]:
        n_replicas = self.copies
        if n_replicas is None:
            n_replicas = int(
                samples.rows.sparkSession.conf.get(COPIES_SETTING, str(DEFAULT_COPIES))
            )
        if n_replicas < 1:
            raise ValueError("a network needs at least one copy")
        samples = samples.filtered(self._usable_rows)
        label_stats = self._units(samples)
        columns = list(map(self._example, self._validation_rows(samples), label_stats))
        rows = samples.stacked(columns)
        sizes = sample_sizes(rows, len(columns))
        if max(sizes) > n_replicas * ROWS_PER_REPLICA_WARNING_THRESHOLD:
            log.warning(
                "%d copies share %d rows; raise %s",
                n_replicas,
                max(sizes),
                COPIES_SETTING,
            )
        runs = [
            _TrainingState(self._new_replica(hidden, sample_no))
            for hidden, sample_no in variants
        ]
        config = TrainingConfig(
            self.is_classifier, self.l2, self.batch_size, self.step_size
        )
        with BlockDataset.hashed(
            rows, sizes, [n_replicas] * len(sizes), ["key"]
        ) as blocks:
            active_runs, epoch = dict(enumerate(runs)), 0
            while active_runs:
                replicas = {run_id: run.replica for run_id, run in active_runs.items()}
                sums = blocks.sums(
                    partial(_train_replicas, replicas, config, self.seed, epoch)
                )
                active_runs = {
                    i: run
                    for i, run in active_runs.items()
                    if self._advance(run, sums[i])
                }
                epoch += 1
        return [
            Network(
                self.features,
                run.replica.widths,
                run.best_parameters if run.validation_scores else run.replica.state[0],
                self.is_classifier,
                *label_stats[run.replica.sample_no],
                run.losses,
                run.validation_scores,
            )
            for run in runs
        ]

    def _example(
        self, is_validation: Column, label_stats: tuple[float, float]
    ) -> dict[str, Column]:
        """Build the input columns for the training tasks."""
        mean, stddev = label_stats
        return {
            "key": col(self.key),
            "validates": is_validation,
            "x": F.array(*map(finite, self.features)).cast("array<float>"),
            "y": ((finite(self.label) - mean) / (stddev or 1)).cast("float"),
        }

    def _units(self, samples: Samples) -> list[tuple[float, float]]:
        """Compute each sample's label mean and stddev in one pass; classifiers use (0, 1)."""
        if self.is_classifier:
            return [(0.0, 1.0)] * len(samples.parts)
        labels = [
            F.when(F.col(PART_COL).isin(*part_ids), col(self.label))
            for part_ids in samples.parts
        ]
        moments = [F.struct(F.avg(label), F.stddev_pop(label)) for label in labels]
        return list(map(tuple, samples.rows.agg(*moments).first()))

    def _validation_rows(self, samples: Samples) -> list[Column]:
        """Return a boolean column per sample that flags its validation rows."""
        if not self.validation:
            return [F.lit(False)] * len(samples.parts)
        label = self.label if self.is_classifier else None
        seed = f"{self.seed}:validation"
        splits = holdouts_per_sample(
            samples.rows,
            self.key,
            PART_COL,
            samples.parts,
            label,
            self.validation,
            seed,
        )
        return [split.part == TEST for split in splits]

    def _new_replica(self, hidden: Sequence[int], sample_no: int) -> _ReplicaSpec:
        widths = [len(self.features), *hidden, 1]
        parameters = initial_parameters(widths, self.seed)
        return _ReplicaSpec(
            widths, sample_no, np.stack([parameters, 0 * parameters, 0 * parameters])
        )

    def _advance(self, run: _TrainingState, sums: np.ndarray) -> bool:
        """Score the previous epoch, apply the new averaged state and return whether to continue."""
        n_train, loss, n_validation, validation_error, steps = sums[:5].tolist()
        if n_validation and run.losses:
            run.validation_scores.append(1 - validation_error / n_validation)
            if run.record(run.validation_scores[-1], self.tolerance):
                run.best_parameters = run.replica.state[0]
        if not n_train or self._is_over(run):
            return False
        state = sums[5:].reshape(run.replica.state.shape) / n_train
        run.replica = run.replica._replace(state=state, steps=round(steps / n_train))
        run.losses.append(loss / n_train)
        if n_validation:
            return True
        run.record(-run.losses[-1], self.tolerance)
        return not self._is_over(run)

    def _is_over(self, run: _TrainingState) -> bool:
        return run.stalled_for > self.patience or len(run.losses) >= self.max_epochs


@dataclass(eq=False, kw_only=True)
class NetworkClassifier(_NetworkLearner):
    """Binary classifier that minimises log loss on a 0/1 label and validates with accuracy."""

    hidden: Sequence[int] = (64, 32)
    is_classifier: ClassVar[bool] = True


@dataclass(eq=False, kw_only=True)
class NetworkRegressor(_NetworkLearner):
    """Regressor that minimises squared error and validates with R-squared."""

    hidden: Sequence[int] = (64, 32, 16)
    is_classifier: ClassVar[bool] = False


def _train_replicas(
    replicas: Mapping[int, _ReplicaSpec],
    how: TrainingConfig,
    seed: int,
    epoch: int,
    sample_no: int,
    copy_no: int,
    blocks: Iterable[Block],
) -> Iterator[tuple[int, np.ndarray]]:
    """Train one replica of each of the sample's networks for an epoch and yield partial sums.

    Each array holds the training row count and loss, the validation row count and error, and then
    the step count and flattened state. The last two are weighted by the training row count.
    """
    specs = {
        run_id: spec for run_id, spec in replicas.items() if spec.sample_no == sample_no
    }
    states = {run_id: spec.state.astype(np.float32) for run_id, spec in specs.items()}
    steps = {run_id: spec.steps for run_id, spec in specs.items()}
    metrics = {run_id: np.zeros(4) for run_id in specs}
    rng = np.random.default_rng([seed, epoch, copy_no])
    for x, y, is_validation in _rebatch_blocks(blocks, SHUFFLED_ROWS) if specs else ():
        order = rng.permutation(np.flatnonzero(~is_validation))
        for run_id, (widths, _, state, _) in specs.items():
            output, _ = forward(unpack_layers(state[0], widths), x[is_validation])
            errors = (
                (output > 0 if how.is_classifier else output) - y[is_validation]
            ) ** 2
            loss = train_minibatches(
                states[run_id], widths, x[order], y[order], steps[run_id], how
            )
            metrics[run_id] += [len(order), loss, len(errors), errors.sum(dtype=float)]
            steps[run_id] += math.ceil(len(order) / how.batch_size)
    for run_id, totals in metrics.items():
        yield run_id, np.append(
            totals, totals[0] * np.append(steps[run_id], states[run_id])
        )


def _rebatch_blocks(blocks: Iterable[Block], size: int) -> Iterator[list[np.ndarray]]:
    """Yield features, labels and validation flags in batches of ``size``, spanning blocks."""
    buffer = None
    for block in blocks:
        columns = [block[name] for name in ("x", "y", "validates")]
        buffer = list(map(np.concatenate, zip(buffer, columns))) if buffer else columns
        while len(buffer[0]) >= size:
            yield [column[:size] for column in buffer]
            buffer = [column[size:] for column in buffer]
    if len(buffer[0]):
        yield buffer


def _deterministic_output(layers: Sequence, matrix: np.ndarray) -> np.ndarray:
    """Run a forward pass and round the output to float32 precision.

    Rounding drops the low-order bits of the matrix product, which vary with a row's batch position.
    """
    return forward(layers, matrix)[0].astype(np.float32).astype(float)
