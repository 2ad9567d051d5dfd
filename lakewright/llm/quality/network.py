"""A small byte-level convolutional network, with forward and backward passes.

Bytes are embedded and passed through a 1D convolution. Each document is split into chunks with
50% overlap. Filter responses are max-pooled per chunk, a hidden layer maps them to a logit, and
the sigmoid of the mean chunk logit is the document's probability.
"""

from dataclasses import dataclass, fields

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakewright.llm.ragged import lengths_to_bounds, concat_ranges

EMBEDDING_SIZE = 8
FILTER_WIDTH = 8
FILTERS = 32
HIDDEN_UNITS = 32
# A chunk is two adjacent cells, plus the bytes needed to complete the last filter window.
CELL_BYTES = 32
CHUNK_SYMBOLS = 2 * CELL_BYTES + FILTER_WIDTH - 1
# Symbol used to pad the end of a text.
PADDING = 256

_CELLS_AT_ONCE = 512


def pad_and_chunk(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pad texts to whole cells and return the symbols, each chunk's first cell, and each text's chunk bounds.

    Every text, even an empty one, has at least one chunk, and chunks never cross text boundaries.
    """
    lengths = np.diff(bounds)
    chunk_counts = np.maximum(-(-lengths // CELL_BYTES) - 1, 1)
    cell_bounds = lengths_to_bounds(chunk_counts + 2)
    symbols = np.full(cell_bounds[-1] * CELL_BYTES, PADDING, np.int16)
    symbols[concat_ranges(cell_bounds[:-1] * CELL_BYTES, lengths)] = data
    return (
        symbols,
        concat_ranges(cell_bounds[:-1], chunk_counts),
        lengths_to_bounds(chunk_counts),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ByteNetwork:
    """The network's weights. Also used to hold their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise random weights with a zero output layer, so every text scores 0.5."""

        def init_weights(rows: int, columns: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (rows, columns)).astype(np.float32)

        fan_in = FILTER_WIDTH * EMBEDDING_SIZE
        return cls(
            embedding=init_weights(PADDING + 1, EMBEDDING_SIZE, 0.5),
            filters=init_weights(fan_in, FILTERS, fan_in**-0.5),
            filter_bias=np.zeros(FILTERS, np.float32),
            hidden=init_weights(FILTERS, HIDDEN_UNITS, FILTERS**-0.5),
            hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
            output=np.zeros(HIDDEN_UNITS, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def arrays(self) -> dict[str, np.ndarray]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def _judge_chunks(
        self, pooled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the filter activations, hidden activations and logits for max-pooled filter responses."""
        activations = np.maximum(pooled + self.filter_bias, 0)
        hidden = np.maximum(activations @ self.hidden + self.hidden_bias, 0)
        return activations, hidden, hidden @ self.output + self.output_bias

    def _cell_peaks(self, symbols: np.ndarray) -> np.ndarray:
        """Max-pool each filter's responses within every cell except the last.

        Windows eight positions apart are contiguous and do not overlap, so each of the eight offsets
        takes a single matrix multiplication over the embedded bytes, without copying any window.
        """
        embedded = self.embedding.take(symbols, 0)
        n_windows = len(symbols) - CELL_BYTES
        pooled = np.full(
            (n_windows // FILTER_WIDTH, FILTERS), -np.inf, self.filters.dtype
        )
        for offset in range(FILTER_WIDTH):
            np.maximum(
                pooled,
                embedded[offset : offset + n_windows].reshape(len(pooled), -1)
                @ self.filters,
                out=pooled,
            )
        return pooled.reshape(-1, CELL_BYTES // FILTER_WIDTH, FILTERS).max(axis=1)

    def probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each text, using all of its chunks."""
        symbols, first_cells, chunk_bounds = pad_and_chunk(data, bounds)
        logits = []
        for cell in range(0, first_cells[-1] + 1, _CELLS_AT_ONCE):
            pooled = self._cell_peaks(
                symbols[cell * CELL_BYTES : (cell + _CELLS_AT_ONCE + 2) * CELL_BYTES]
            )
            logits.append(
                self._judge_chunks(
                    np.maximum(pooled[:-1], pooled[1:], dtype=np.float64)
                )[2]
            )
        logit_sums = np.add.reduceat(
            np.concatenate(logits)[first_cells], chunk_bounds[:-1]
        )
        return sigmoid(logit_sums / np.diff(chunk_bounds))

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteNetwork"]:
        """Return the mean log loss and its gradients for symbols of shape (texts, chunks per text, ``CHUNK_SYMBOLS``)."""
        n_texts, chunks_per_text, _ = chunks.shape
        windows = sliding_window_view(
            chunks.reshape(-1, CHUNK_SYMBOLS), FILTER_WIDTH, axis=1
        )
        embedded = self.embedding.take(windows, 0).reshape(-1, len(self.filters))
        responses = (embedded @ self.filters).reshape(len(windows), -1, FILTERS)
        max_indices = responses.argmax(axis=1, keepdims=True)
        activations, hidden, chunk_logits = self._judge_chunks(
            np.take_along_axis(responses, max_indices, 1)[:, 0]
        )
        logits = chunk_logits.reshape(n_texts, chunks_per_text).mean(axis=1)
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))

        grad_logits = np.repeat(
            (sigmoid(logits) - labels) / len(windows), chunks_per_text
        ).astype(logits.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T * (activations > 0)
        grad_responses = np.zeros_like(responses)
        np.put_along_axis(grad_responses, max_indices, grad_pooled[:, None], 1)
        grad_responses = grad_responses.reshape(-1, FILTERS)
        grad_embedded = (grad_responses @ self.filters.T).reshape(-1, EMBEDDING_SIZE)
        symbols = windows.ravel().astype(np.intp)
        grad_embedding = [
            np.bincount(symbols, column, PADDING + 1) for column in grad_embedded.T
        ]
        return loss, ByteNetwork(
            embedding=np.transpose(grad_embedding),
            filters=embedded.T @ grad_responses,
            filter_bias=grad_pooled.sum(axis=0),
            hidden=activations.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=hidden.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )
