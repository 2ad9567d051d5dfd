"""Data-parallel training of small networks using gradient aggregation.

Each step is an ordinary Spark job: every partition computes the gradient for its part of a batch,
and Spark sums the non-zero entries. The model is therefore independent of the partitioning, and
losing an executor only requires rerunning its tasks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.hashing import bucket
from lakewright.storage.scratch import scratch_folder
from lakewright.storage.tables import write_folder

Weights = dict[str, np.ndarray]


class SparseGradient(NamedTuple):
    """Gradient of a large weight array: ``values`` are summed at the flat indices ``cells``; the rest is zero."""

    cells: np.ndarray
    values: np.ndarray


Gradient = np.ndarray | SparseGradient
Gradients = dict[str, Gradient]

# (weights, batch) -> (mean loss, gradient for each weight array).
Objective = Callable[[Weights, pa.RecordBatch], tuple[float, Gradients]]

_MICRO_BATCH_SIZE = 128


def split_into_hash_batches(
    examples: DataFrame, keys: Sequence[str], num_batches: int, seed: int
) -> list[DataFrame]:
    """Split examples into deterministic batches by hashing ``keys`` and ``seed``, writing one partition per batch."""
    bucketed = examples.withColumn(
        "_batch", bucket(num_batches, f"batch {seed}", *keys)
    )
    stored = write_folder(
        bucketed, scratch_folder(examples.sparkSession, "batches"), ["_batch"]
    )
    return [
        stored.filter(F.col("_batch") == batch_id).drop("_batch")
        for batch_id in range(num_batches)
    ]


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate(
        [weights[name].ravel() for name in sorted(weights)], dtype=np.float64
    )


def _parts(flat: np.ndarray, template: Weights) -> Weights:
    """Split ``flat`` into one view per weight array in ``template``."""
    names = sorted(template)
    return dict(
        zip(
            names,
            np.split(flat, np.cumsum([template[name].size for name in names])[:-1]),
        )
    )


def _unflatten_weights(flat: np.ndarray, template: Weights) -> Weights:
    return {
        name: view.reshape(template[name].shape).astype(template[name].dtype)
        for name, view in _parts(flat, template).items()
    }


def _compute_loss_and_gradient(
    examples: DataFrame, weights: Weights, objective: Objective
) -> tuple[float, np.ndarray] | None:
    """Return the mean loss and mean flattened gradient, or None if there are no examples."""
    weights_bc = examples.sparkSession.sparkContext.broadcast(weights)
    num_slots = 2 + sum(map(np.size, weights.values()))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first two slots hold the row count and loss, so one aggregation sums them with the gradients.
        sums = np.zeros(num_slots)
        grad_sums = _parts(sums[2:], weights_bc.value)
        for batch in batches:
            for offset in range(0, batch.num_rows, _MICRO_BATCH_SIZE):
                micro_batch = batch.slice(offset, _MICRO_BATCH_SIZE)
                loss, gradients = objective(weights_bc.value, micro_batch)
                sums[:2] += micro_batch.num_rows, micro_batch.num_rows * loss
                for name, gradient in gradients.items():
                    if isinstance(gradient, SparseGradient):
                        np.add.at(
                            grad_sums[name],
                            gradient.cells,
                            micro_batch.num_rows * gradient.values.astype(float),
                        )
                    else:
                        grad_sums[
                            name
                        ] += micro_batch.num_rows * gradient.ravel().astype(float)
        yield pa.record_batch({"slot": np.flatnonzero(sums), "value": sums[sums != 0]})

    totals = (
        examples.mapInArrow(accumulate, "slot long, value double")
        .groupBy("slot")
        .agg(F.sum("value"))
        .toArrow()
    )
    weights_bc.unpersist()
    sums = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_slots)
    return (float(sums[1] / sums[0]), sums[2:] / sums[0]) if sums[0] else None


def mean_loss(
    examples: DataFrame, weights: Weights, objective: Objective
) -> float | None:
    """Return the mean loss for fixed weights, or None if there are no examples."""
    return (_compute_loss_and_gradient(examples, weights, objective) or [None])[0]


class Trainer:
    """Optimises ``weights`` with Adam, taking one step per batch."""

    def __init__(
        self, weights: Weights, objective: Objective, learning_rate: float = 0.08
    ):
        self.weights = weights
        self.objective = objective
        self.learning_rate = learning_rate
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def _step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.3 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        direction = (
            self._mean
            / (1 - 0.7**self._steps)
            / (np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-6)
        )
        self.weights = _unflatten_weights(
            _flatten_weights(self.weights) - self.learning_rate * direction,
            self.weights,
        )

    def epoch(self, batches: Iterable[DataFrame]) -> float | None:
        """Train on each batch in order and return the mean batch loss, or None if there are no examples."""
        losses = []
        for batch in batches:
            if loss_and_grad := _compute_loss_and_gradient(
                batch, self.weights, self.objective
            ):
                losses.append(loss_and_grad[0])
                self._step(loss_and_grad[1])
        return float(np.mean(losses)) if losses else None
