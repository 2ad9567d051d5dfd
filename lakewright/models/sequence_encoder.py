"""A small neural encoder for sequences of categorical records, with two training objectives.

A sequence is a list of steps, and a step is a list of category codes, one per field. The network
sums a step's embeddings and its positional encoding, applies tanh, mean-pools over the steps and
projects the result. Every category has its own embedding row, and sequence length is unbounded.

The cost per step is nearly independent of cardinality: high-cardinality fields are decoded with a
hierarchical softmax (Morin and Bengio, 2005) and use sparse gradients.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.models.arrays import to_lists, to_matrix
from lakewright.models.training import Gradient, Gradients, SparseGradient, Weights

WIDTH = 32
# Fields up to this cardinality use a flat softmax and dense gradients.
MAX_FLAT_CODES = 512

_STEPS_PER_BATCH = 512


def initial_weights(
    vocab_sizes: Sequence[int], seed: int, decoded_fields: int = 0
) -> Weights:
    """Randomly initialise the embedding tables, the projection and decoders for the first ``decoded_fields`` fields."""
    shapes = {f"table_{field}": (size, WIDTH) for field, size in enumerate(vocab_sizes)}
    shapes |= {
        f"decoder_{field}": (WIDTH, vocab_sizes[field])
        for field in range(decoded_fields)
    }
    shapes["projection"] = (WIDTH, WIDTH)
    rng = np.random.default_rng(seed)
    return {
        name: rng.normal(0, WIDTH**-0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def _positional_encoding(positions: np.ndarray) -> np.ndarray:
    """Return sinusoidal positional encodings, with wavelengths from six steps to tens of thousands."""
    distinct, inverse = np.unique_inverse(positions)
    angles = distinct[:, None] * np.geomspace(1, 1e-4, WIDTH // 2)
    return (
        (np.hstack([np.sin(angles), np.cos(angles)]) * WIDTH**-0.5)
        .astype(np.float32)
        .take(inverse, axis=0)
    )


def _hidden_states(
    weights: Weights, codes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    embedded = sum(
        weights[f"table_{field}"].take(column, axis=0)
        for field, column in enumerate(codes.T)
    )
    return np.tanh(embedded + _positional_encoding(positions))


class _Steps(NamedTuple):
    """The flattened steps of a batch of non-empty sequences. ``places`` holds each step's zero-based position."""

    codes: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, sequences: pa.Array) -> "_Steps":
        lengths = sequences.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        positions = np.arange(lengths.sum()) - np.repeat(starts, lengths)
        return cls(
            sequences.flatten().flatten().to_numpy().reshape(len(positions), -1),
            positions,
            starts,
            lengths,
        )


def _scatter(rows: np.ndarray, gradients: np.ndarray, vocab_size: int) -> Gradient:
    """Scatter-add the gradients into the corresponding rows of an embedding table."""

    def to_flat_indices(row_indices: np.ndarray) -> np.ndarray:
        return (
            row_indices[:, None].astype(np.int64) * WIDTH + np.arange(WIDTH)
        ).ravel()

    if vocab_size <= MAX_FLAT_CODES:
        return np.bincount(
            to_flat_indices(rows), gradients.ravel(), vocab_size * WIDTH
        ).reshape(vocab_size, WIDTH)
    distinct, inverse = np.unique_inverse(rows)
    return SparseGradient(
        to_flat_indices(distinct),
        np.bincount(to_flat_indices(inverse), gradients.ravel()),
    )


def _encode(
    weights: Weights, steps: _Steps
) -> tuple[np.ndarray, Callable[[np.ndarray], Gradients]]:
    """Return one embedding per sequence and a function that backpropagates their gradient to the weights."""
    states = _hidden_states(weights, steps.codes, steps.places)
    inv_lengths = (1 / steps.lengths[:, None]).astype(states.dtype)
    pooled = np.add.reduceat(states, steps.starts) * inv_lengths

    def backward(grad: np.ndarray) -> Gradients:
        step_grads = np.repeat(
            grad @ weights["projection"].T * inv_lengths, steps.lengths, axis=0
        ) * (1 - states**2)
        table_codes = {
            f"table_{field}": column for field, column in enumerate(steps.codes.T)
        }
        table_grads = {
            name: _scatter(column, step_grads, len(weights[name]))
            for name, column in table_codes.items()
        }
        return {"projection": pooled.T @ grad, **table_grads}

    return pooled @ weights["projection"], backward


def _flat_softmax(
    decoder: np.ndarray, hidden: np.ndarray, codes: np.ndarray, shares: np.ndarray
) -> tuple[float, np.ndarray, Gradient]:
    """Return the cross-entropy loss, weighted by ``shares``, and its gradients for ``hidden`` and ``decoder``."""
    logits = hidden @ decoder
    target_idx = (np.arange(len(codes)), codes)
    error = np.exp(logits - logits.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    loss = -shares @ np.log(error[target_idx] + 1e-30)
    error[target_idx] -= 1
    error *= shares[:, None]
    return loss, error @ decoder.T, hidden.T @ error


def _hierarchical_softmax(
    decoder: np.ndarray, hidden: np.ndarray, codes: np.ndarray, shares: np.ndarray
) -> tuple[float, np.ndarray, Gradient]:
    """Like :func:`_flat_softmax`, but treat the codes as leaves of a binary tree and score only their paths.

    Decoder column ``n`` chooses between nodes ``2n`` and ``2n + 1``. Leaf indices start after the last column.
    """
    vocab_size = decoder.shape[1]
    loss = 0.0
    hidden_grad = np.empty_like(hidden)
    indices = []
    values = []
    # Adjacent codes share most of their path, so a sorted chunk touches few decoder columns.
    for chunk in np.array_split(np.argsort(codes), len(codes) // _STEPS_PER_BATCH + 1):
        distinct, inverse = np.unique_inverse(codes[chunk])
        paths = (distinct[:, None] + vocab_size) >> np.arange(vocab_size.bit_length())
        nodes, node_idx = np.unique_inverse(paths >> 1)
        branch_signs = np.where(paths > 1, paths % 2 * 2 - 1, 0).astype(hidden.dtype)[
            inverse
        ]
        states = hidden[chunk]
        columns = decoder[:, nodes]
        path_idx = (np.arange(len(chunk))[:, None], node_idx[inverse])
        node_losses = np.logaddexp(
            0, -branch_signs * (states @ columns)[path_idx]
        ) * np.abs(branch_signs)
        loss += shares[chunk] @ node_losses.sum(axis=1)
        error = np.zeros((len(chunk), len(nodes)), hidden.dtype)
        error[path_idx] = branch_signs * np.expm1(-node_losses) * shares[chunk, None]
        hidden_grad[chunk] = error @ columns.T
        indices.append((np.arange(WIDTH)[:, None] * vocab_size + nodes).ravel())
        values.append((states.T @ error).ravel())
    return (
        loss,
        hidden_grad,
        SparseGradient(np.concatenate(indices), np.concatenate(values)),
    )


def reconstruction_loss(
    weights: Weights, batch: pa.RecordBatch
) -> tuple[float, Gradients]:
    """Autoencoder objective: reconstruct ``steps`` from the embedding and positions, weighting sequences equally."""
    steps = _Steps.of(batch["steps"])
    vectors, backward = _encode(weights, steps)
    hidden = np.tanh(
        np.repeat(vectors, steps.lengths, axis=0) + _positional_encoding(steps.places)
    )
    targets = {
        name: codes
        for field, codes in enumerate(steps.codes.T)
        if (name := f"decoder_{field}") in weights
    }
    step_weights = np.repeat(
        1 / (steps.lengths * len(vectors) * len(targets)), steps.lengths
    ).astype(hidden.dtype)

    loss, hidden_grad, decoder_grads = 0.0, 0.0, {}
    for name, codes in targets.items():
        softmax = (
            _flat_softmax
            if weights[name].shape[1] <= MAX_FLAT_CODES
            else _hierarchical_softmax
        )
        field_loss, field_grad, decoder_grads[name] = softmax(
            weights[name], hidden, codes, step_weights
        )
        loss = loss + field_loss
        hidden_grad = hidden_grad + field_grad
    return (
        float(loss),
        backward(np.add.reduceat(hidden_grad * (1 - hidden**2), steps.starts))
        | decoder_grads,
    )


def contrastive_loss(
    weights: Weights, batch: pa.RecordBatch, temperature: float = 0.2
) -> tuple[float, Gradients]:
    """InfoNCE objective over each example's ``members``: a query, its positive, and then its negatives."""
    sizes = batch["members"].value_lengths().to_numpy()
    vectors, backward = _encode(weights, _Steps.of(batch["members"].flatten()))
    norms = np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12
    unit_vectors = vectors / norms
    query_idx = np.cumsum(sizes) - sizes
    query_vectors = np.repeat(unit_vectors[query_idx], sizes, axis=0)
    error = np.exp(((unit_vectors * query_vectors).sum(axis=1) - 1) / temperature)
    error[query_idx] = 0
    error /= np.repeat(np.add.reduceat(error, query_idx), sizes)
    loss = -np.log(error[query_idx + 1]).mean()
    error[query_idx + 1] -= 1
    error = error[:, None] / (temperature * len(sizes))
    grad = error * query_vectors
    grad[query_idx] = np.add.reduceat(error * unit_vectors, query_idx)
    return float(loss), backward(
        (grad - unit_vectors * (grad * unit_vectors).sum(axis=1, keepdims=True)) / norms
    )


def sequence_vector(
    steps: ColumnOrName, weights: Weights, batch_size: int = 512
) -> Column:
    """Return the embedding of a non-empty sequence."""

    @F.arrow_udf("array<float>")
    def embed(sequences: pa.Array) -> pa.Array:
        batches = [
            sequences.slice(offset, batch_size)
            for offset in range(0, len(sequences), batch_size)
        ]
        return to_lists(
            np.concatenate(
                [_encode(weights, _Steps.of(batch))[0] for batch in batches],
                dtype=np.float32,
            )
        )

    return embed(as_column(steps))


def step_vector(
    codes: ColumnOrName, position: ColumnOrName, weights: Weights
) -> Column:
    """Embed one step at a zero-based position. Averaging over a sequence of any length gives its embedding."""

    @F.arrow_udf("array<float>")
    def embed(steps: pa.Array, positions: pa.Array) -> pa.Array:
        return to_lists(
            _hidden_states(weights, to_matrix(steps).astype(int), positions.to_numpy())
            @ weights["projection"]
        )

    # Marked nondeterministic so that filter pushdown never duplicates the UDF call.
    return embed.asNondeterministic()(as_column(codes), as_column(position))
