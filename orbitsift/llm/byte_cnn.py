"""A small byte-level CNN text classifier implemented in NumPy.

Each text is split into overlapping chunks, which are convolved and max-pooled. The pooled features
feed a hidden layer, so the model can also respond to the absence of a pattern. Hidden activations
are averaged over all chunks to produce one probability per text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from orbitsift.llm import arrays

CHUNK_BYTES = 256
FILTER_WIDTH = 5
FILTERS = 16
HIDDEN_UNITS = 16
# This byte never occurs in UTF-8.
PADDING_BYTE = 0xFF

_CONV_OUTPUT_LENGTH = CHUNK_BYTES - FILTER_WIDTH + 1
# Small enough for a batch's feature maps to fit in the CPU cache.
_CHUNK_BATCH_SIZE = 16


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into evenly spaced chunks that cover every convolution window.

    Returns the chunks, one per row, and per-text offsets. A short text is padded to one chunk.
    Null or empty text yields no chunks.
    """
    data, offsets = arrays.from_binary(texts)
    lengths = np.diff(offsets)
    max_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = np.where(lengths > 0, 1 + -(-max_starts // _CONV_OUTPUT_LENGTH), 0)
    text_idx = arrays.get_parent_indices(chunk_counts)
    chunk_starts = (
        arrays.concat_ranges(0, chunk_counts)
        * max_starts[text_idx]
        // np.maximum(chunk_counts - 1, 1)[text_idx]
    )
    windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[offsets[text_idx] + chunk_starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = PADDING_BYTE
    return chunks, arrays.lengths_to_offsets(chunk_counts)


@dataclass(frozen=True)
class ByteCnn:
    """CNN parameters. ``filters[pos, byte]`` holds each filter's weight for a byte at ``pos``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def has_learned(self) -> bool:
        """Whether the model has been trained on at least one example."""
        return bool(self.output.any())

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each full text, or 0 for null or empty text."""
        chunks, offsets = chunk_texts(texts)
        pooled = np.empty((len(chunks), FILTERS))
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            pooled[batch] = self._responses(chunks[batch]).max(axis=0)
        return self._combine(pooled, offsets)[-1] * (np.diff(offsets) > 0)

    def gradients(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "ByteCnn":
        """Compute gradients of the mean log loss over texts. ``offsets`` groups chunks by text."""
        feature_maps = self._responses(chunks)
        pooled = feature_maps.max(axis=0)
        max_positions = feature_maps.argmax(axis=0)
        activations, mean_activations, probabilities = self._combine(pooled, offsets)
        chunk_counts = np.diff(offsets)
        grad_logits = (probabilities - labels) / len(labels)
        grad_hidden = np.outer(
            np.repeat(grad_logits / chunk_counts, chunk_counts), self.output
        ) * (activations > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        grad_filters = np.zeros((FILTER_WIDTH, 256 * FILTERS))
        for pos in range(FILTER_WIDTH):
            input_bytes = np.take_along_axis(
                chunks, max_positions + pos, axis=1
            ).astype(np.int64)
            np.add.at(
                grad_filters[pos],
                (input_bytes * FILTERS + np.arange(FILTERS)).ravel(),
                grad_pooled,
            )
        return ByteCnn(
            grad_filters.reshape(self.filters.shape),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            mean_activations.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution feature maps, with shape (position, chunk, filter)."""
        inputs = chunks.T.astype(np.intp, order="C")
        feature_maps = self.filters[0].take(inputs[:_CONV_OUTPUT_LENGTH], axis=0)
        for pos in range(1, FILTER_WIDTH):
            feature_maps += self.filters[pos].take(
                inputs[pos : pos + _CONV_OUTPUT_LENGTH], axis=0
            )
        return feature_maps

    def _combine(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return per-chunk hidden activations, their per-text means and per-text probabilities."""
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        mean_activations = (
            arrays.sum_segments(activations, offsets, np.float64)
            / np.maximum(np.diff(offsets), 1)[:, None]
        )
        return (
            activations,
            mean_activations,
            (1 + np.tanh((mean_activations @ self.output + self.output_bias) / 2)) / 2,
        )


def train(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 32,
    chunks_per_text: int = 4,
    learning_rate: float = 0.02,
) -> ByteCnn:
    """Train the CNN with Adam on chunked, labelled texts. With no examples, it predicts 0.5."""
    rng = np.random.default_rng(seed)
    model = ByteCnn(
        rng.normal(0, 0.05, (FILTER_WIDTH, 256, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        np.full(HIDDEN_UNITS, 0.5),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    weights = vars(model)
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1 if len(examples) else 0):
        sample_idx = rng.integers(len(examples), size=batch_size)
        batch = [rng.permutation(examples[i])[:chunks_per_text] for i in sample_idx]
        offsets = arrays.lengths_to_offsets([len(chunks) for chunks in batch])
        gradients = model.gradients(np.concatenate(batch), offsets, labels[sample_idx])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in vars(gradients).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-4)
            )
    return model
