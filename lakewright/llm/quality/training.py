"""Fit the network on a bounded sample of labelled chunks."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakewright.llm.quality.network import (
    CELL_BYTES,
    CHUNK_SYMBOLS,
    PADDING,
    ByteNetwork,
    pad_and_chunk,
)
from lakewright.llm.ragged import lengths_to_bounds, parent_indices

# Fraction of examples truncated to a few bytes, because very short texts are too rare to learn from.
_SHORT_EXAMPLE_FRACTION = 0.1
# Final weights are quantised to multiples of 1 / _WEIGHT_STEPS. Their products then sum without
# rounding error, so a text's score is bit-identical regardless of the other texts in its batch.
_WEIGHT_STEPS = 256
_LETTERS = np.array([range(ord(first), ord(first) + 26) for first in "Aa"])


@dataclass(frozen=True)
class Training:
    """Sampling limits and training hyperparameters.

    The sample holds at most ``max_documents`` labelled documents, each with at most
    ``max_chunks`` chunks spaced evenly across its text: 36 MB by default.

    A ``relettered_share`` fraction of the examples is augmented by permuting the alphabet, so the network
    cannot memorise the words of a few low-quality documents. Set it to 0 if the labels depend on vocabulary.
    """

    max_documents: int = 4000
    max_chunks: int = 64
    steps: int = 600
    documents_per_step: int = 32
    chunks_per_document: int = 4
    learning_rate: float = 0.01
    relettered_share: float = 0.5
    seed: int = 0


def sample_chunks(
    data: np.ndarray, bounds: np.ndarray, max_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_chunks`` evenly spaced chunks per text as rows of symbols, along with their bounds."""
    symbols, first_cells, chunk_bounds = pad_and_chunk(data, bounds)
    n_chunks = np.diff(chunk_bounds)
    n_sampled = np.minimum(n_chunks, max_chunks)
    sample_bounds = lengths_to_bounds(n_sampled)
    text_idx = parent_indices(sample_bounds)
    indices = (
        chunk_bounds[text_idx]
        + (np.arange(len(text_idx)) - sample_bounds[text_idx])
        * n_chunks[text_idx]
        // n_sampled[text_idx]
    )
    return (
        sliding_window_view(symbols, CHUNK_SYMBOLS)[first_cells[indices] * CELL_BYTES],
        sample_bounds,
    )


def _sample_examples(
    chunks: np.ndarray,
    bounds: np.ndarray,
    text_idx: np.ndarray,
    config: Training,
    rng: np.random.Generator,
) -> np.ndarray:
    shape = (len(text_idx), config.chunks_per_document)
    examples = chunks[
        rng.integers(bounds[text_idx, None], bounds[text_idx + 1, None], shape)
    ]
    for permute_idx in np.flatnonzero(
        rng.random(len(text_idx)) < config.relettered_share
    ):
        symbol_map = np.arange(PADDING + 1)
        symbol_map[_LETTERS] = rng.permutation(_LETTERS, axis=1)
        examples[permute_idx] = symbol_map[examples[permute_idx]]
    for truncate_idx in np.flatnonzero(
        rng.random(len(text_idx)) < _SHORT_EXAMPLE_FRACTION
    ):
        examples[truncate_idx, :, rng.integers(CHUNK_SYMBOLS) :] = PADDING
    return examples


def fit_network(
    chunks: np.ndarray, bounds: np.ndarray, labels: np.ndarray, config: Training
) -> ByteNetwork:
    """Minimise the log loss using Adam with learning rate decay.

    Each step samples a class-balanced batch, and the class prior is restored in the output bias at
    the end. If either class has no examples, only the prior is learned.
    """
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    weights = network.arrays()
    moment1, moment2 = (
        {name: np.zeros_like(array) for name, array in weights.items()}
        for _ in range(2)
    )

    for step in range(1, config.steps + 1) if all(map(len, class_indices)) else ():
        text_idx = np.concatenate(
            [
                rng.choice(indices, config.documents_per_step // 2)
                for indices in class_indices
            ]
        )
        examples = _sample_examples(chunks, bounds, text_idx, config, rng)
        lr = config.learning_rate * min(1.0, 2 * (1 - (step - 1) / config.steps))
        for name, gradient in (
            network.gradients(examples, labels[text_idx])[1].arrays().items()
        ):
            moment1[name] += 0.1 * (gradient - moment1[name])
            moment2[name] += 0.01 * (gradient**2 - moment2[name])
            weights[name] -= (
                lr
                * moment1[name]
                / (1 - 0.9**step)
                / (np.sqrt(moment2[name] / (1 - 0.99**step)) + 1e-8)
            )

    for array in weights.values():
        array[:] = np.round(array * _WEIGHT_STEPS) / _WEIGHT_STEPS
    weights["output_bias"] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network
