"""A small byte-level convolutional text classifier and its training loop.

Each text is split into overlapping chunks, whose bytes are embedded, convolved and max-pooled. The
length-weighted mean of the chunk logits gives one probability per text.

A linear filter can't test two bytes for equality, so each byte has a second embedding, used when it matches
the byte at the same position in the previous word. This lets the filters learn to detect repeated words.
"""

import io
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from curbflow.llm.batches import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from curbflow.llm.words import is_space

EMBEDDING_SIZE = 8
FILTERS = 32
FILTER_BYTES = 16
STRIDE = 4
CHUNK_BYTES = 128

# Chunks overlap enough that every convolution window is fully contained in one chunk.
CHUNK_STEP = CHUNK_BYTES - FILTER_BYTES + STRIDE
CHUNKS_PER_BATCH = 64

# Assumed label error rate, used for label smoothing to prevent overconfidence on easy examples.
LABEL_NOISE = 0.005

_ECHO, _PADDING = 256, 512
_WINDOWS = CHUNK_STEP // STRIDE


class Chunks(NamedTuple):
    """One row of symbols per chunk, with the index of its source text and its fraction of that text's length."""

    symbols: np.ndarray
    text: np.ndarray
    share: np.ndarray


def chunk_texts(texts: pa.Array) -> Chunks:
    data, text_offsets = to_bytes_and_offsets(texts)
    lengths = np.diff(text_offsets)
    chunk_offsets = lengths_to_offsets(-(-lengths // CHUNK_STEP))
    text_idx = offsets_to_parent_indices(chunk_offsets)
    start = (np.arange(len(text_idx)) - chunk_offsets[text_idx]) * CHUNK_STEP
    remaining = lengths[text_idx] - start

    padded = np.concatenate(
        (_encode_symbols(data, text_offsets), np.full(CHUNK_BYTES, _PADDING, np.int16))
    )
    symbols = sliding_window_view(padded, CHUNK_BYTES)[text_offsets[text_idx] + start]
    partial = np.flatnonzero(remaining < CHUNK_BYTES)
    symbols[partial] = np.where(
        np.arange(CHUNK_BYTES) < remaining[partial, None], symbols[partial], _PADDING
    )
    return Chunks(
        symbols,
        text_idx,
        (np.minimum(remaining, CHUNK_STEP) / lengths[text_idx]).astype(np.float32),
    )


def _encode_symbols(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_word_start = np.concatenate(([True], is_space(data)))
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    lengths = np.diff(word_offsets)
    word_lags = np.concatenate(([0], lengths)).astype(np.int32)
    word_lags[np.searchsorted(word_offsets, text_offsets)] = 0
    byte_lags = np.repeat(word_lags[:-1], lengths)
    is_repeat = (byte_lags > 0) & (
        data == data.take(np.arange(len(data), dtype=np.int32) - byte_lags)
    )
    return data + is_repeat * np.int16(_ECHO)


@dataclass
class ByteNetwork:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, base_rate: float, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random filters and an output layer that predicts ``base_rate`` for every text."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        embeddings = rng.normal(0, 0.1, (_PADDING + 1, EMBEDDING_SIZE))
        embeddings[_ECHO:_PADDING, 0] += 1
        filters = rng.normal(0, fan_in**-0.5, (fan_in, FILTERS))
        params = (
            embeddings,
            filters,
            np.zeros(FILTERS),
            np.zeros(FILTERS),
            np.log([base_rate / (1 - base_rate)]),
        )
        return cls(*(param.astype(np.float32) for param in params))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "ByteNetwork":
        return cls(**np.load(io.BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @property
    def weights(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict one probability per text. An empty text has no chunks, so only the output bias applies."""
        return self._predict(chunk_texts(texts), len(texts))

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each of :attr:`weights`."""
        chunks = chunk_texts(texts)
        errors = ((self._predict(chunks, len(texts)) - labels) / len(texts)).astype(
            np.float32
        )
        grads = ByteNetwork(*map(np.zeros_like, self.weights))
        grads.output_bias += errors.sum()
        for rows in _batch_slices(chunks):
            self._add_gradients(
                grads,
                chunks.symbols[rows],
                errors[chunks.text[rows]] * chunks.share[rows],
            )
        return grads.weights

    def _predict(self, chunks: Chunks, num_texts: int) -> np.ndarray:
        chunk_logits = np.empty(len(chunks.text))
        for rows in _batch_slices(chunks):
            chunk_logits[rows] = (
                self._pool(self._convolve(chunks.symbols[rows])[1]) @ self.output
            )
        logits = (
            np.bincount(chunks.text, chunk_logits * chunks.share, num_texts)
            + self.output_bias
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def _convolve(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows as rows, and the filter responses with shape (window, chunk, filter)."""
        embedded = self.embeddings.take(symbols, axis=0).reshape(len(symbols), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, :: STRIDE * EMBEDDING_SIZE
        ]
        windows = np.ascontiguousarray(windows.swapaxes(0, 1)).reshape(
            -1, len(self.filters)
        )
        return windows, (windows @ self.filters).reshape(
            _WINDOWS, len(symbols), FILTERS
        )

    def _pool(self, responses: np.ndarray) -> np.ndarray:
        return np.maximum(responses.max(axis=0) + self.filter_bias, 0)

    def _add_gradients(
        self, grads: "ByteNetwork", symbols: np.ndarray, d_logits: np.ndarray
    ) -> None:
        windows, responses = self._convolve(symbols)
        pooled = self._pool(responses)
        d_pooled = np.outer(d_logits, self.output) * (pooled > 0)
        d_responses = np.zeros_like(responses)
        np.put_along_axis(
            d_responses, responses.argmax(axis=0)[None], d_pooled[None], axis=0
        )
        d_responses = d_responses.reshape(-1, FILTERS)

        d_windows = (d_responses @ self.filters.T).reshape(
            _WINDOWS, len(symbols), FILTER_BYTES, EMBEDDING_SIZE
        )
        d_embedded = np.zeros((*symbols.shape, EMBEDDING_SIZE), d_windows.dtype)
        for window, d_window in enumerate(d_windows):
            d_embedded[:, window * STRIDE : window * STRIDE + FILTER_BYTES] += d_window
        for dimension, column in enumerate(d_embedded.reshape(-1, EMBEDDING_SIZE).T):
            grads.embeddings[:, dimension] += np.bincount(
                symbols.ravel(), column, len(self.embeddings)
            )
        grads.filters += windows.T @ d_responses
        grads.filter_bias += d_pooled.sum(axis=0)
        grads.output += d_logits @ pooled


def _batch_slices(chunks: Chunks) -> list[slice]:
    return [
        slice(start, start + CHUNKS_PER_BATCH)
        for start in range(0, len(chunks.text), CHUNKS_PER_BATCH)
    ]


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    batch_size: int = 16,
    lr: float = 0.01,
    seed: int = 0,
) -> ByteNetwork:
    """Train on full texts and labels in [0, 1], using Adam with linear learning rate decay to zero.

    Batches are class-balanced, so the minority class is learned equally well and scores don't depend on
    the class ratio of the training data. With fewer than two classes, training is skipped and the network
    predicts the smoothed label mean for every text.
    """
    rng = np.random.default_rng(seed)
    is_positive = labels >= 0.5
    if is_positive.all() or not is_positive.any():
        return ByteNetwork.untrained((labels.sum() + 1) / (len(labels) + 2), rng)

    network = ByteNetwork.untrained(0.5, rng)
    class_indices = (
        rng.permutation(np.flatnonzero(mask)) for mask in (is_positive, ~is_positive)
    )
    batches = np.hstack(
        [np.resize(indices, (steps, batch_size // 2)) for indices in class_indices]
    )
    targets = labels.clip(LABEL_NOISE, 1 - LABEL_NOISE)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network.weights] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        grads = network.gradients(texts.take(batch), targets[batch])
        for weight, first_moment, second_moment, grad in zip(
            network.weights, first_moments, second_moments, grads
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
