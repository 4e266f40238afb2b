"""A convolutional text classifier based on Kim (EMNLP 2014).

A word's vector is a sum of hashed embeddings, one for the word and one per stem length, so the
model generalises to unseen inflections of known words. Filters of several widths are convolved over
the whole text and max-pooled, and a linear layer maps the pooled features to a logit.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from aislewise.llm.arrays import (
    lengths_to_offsets,
    distinct,
    mix64,
    parent_indices,
    ranges,
)
from aislewise.llm.descent import Adam, sigmoid
from aislewise.llm.tasks import chunk_slices
from aislewise.llm.text import hash_ranges, terms

# Keep matrix multiplications small enough to fit in the CPU cache and run single-threaded.
_POSITIONS_PER_BATCH = 1024


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters. The architecture bounds the model size."""

    bucket_bits: int = 19
    stem_bytes: tuple[int, ...] = (4, 5)
    dim: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class Encoded:
    """Embedding row indices of each word and its stems. Texts are right-padded with all-zero row 0."""

    rows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, settings: CnnSettings) -> "Encoded":
        """Hash the words and stems of a batch of texts to embedding row indices."""
        words = terms(strings)
        hashes = [words.hashes()]
        for stem_length in settings.stem_bytes:
            ends = np.minimum(words.ends, words.starts + stem_length)
            hashes.append(
                mix64(hash_ranges(words.data, words.starts, ends) + stem_length)
            )
        bounds = lengths_to_offsets(words.counts + max(settings.widths))
        rows = np.zeros((len(hashes), bounds[-1]), np.int64)
        positions = ranges(bounds[:-1], words.counts)
        for row, hashed in zip(rows, hashes):
            row[positions] = (hashed >> 64 - settings.bucket_bits).view(np.int64) + 1
        return cls(rows, bounds)


@dataclass(frozen=True)
class TextCnn:
    """Model parameters. `filters` has shape (offset, filter, dim) and is 0 past a filter's width."""

    settings: CnnSettings
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, texts: Encoded) -> np.ndarray:
        """Return the log-odds of label 1 for each text, assuming balanced classes."""
        activations = self._responses(texts, self._vectors(texts))
        pooled = np.maximum.reduceat(activations, texts.bounds[:-1], axis=1).T
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def gradients(
        self, texts: Encoded, labels: np.ndarray, weights: np.ndarray | float
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute the gradients of the weighted log loss.

        Returns the gradients of the four dense parameters, the affected embedding row indices, and
        the gradients of those rows. Max pooling backpropagates to one window per text and filter.
        """
        vectors = self._vectors(texts)
        activations = self._responses(texts, vectors)
        spans = zip(texts.bounds, texts.bounds[1:])
        peaks = np.array(
            [start + activations[:, start:end].argmax(axis=1) for start, end in spans]
        )
        features = np.maximum(
            np.take_along_axis(activations.T, peaks, 0) + self.filter_bias, 0
        )

        errors = (sigmoid(features @ self.output + self.output_bias) - labels) * weights
        pooled_grads = errors[:, None] * self.output * (features > 0)
        windows = peaks + np.arange(len(self.filters))[:, None, None]
        filter_grads = np.einsum(
            "tf,otfd->ofd", pooled_grads, vectors[windows]
        ) * _filter_mask(self.settings)
        vector_grads = pooled_grads[None, :, :, None] * self.filters[:, None]
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            errors @ features,
            errors.sum(keepdims=True),
        ]
        return (
            dense_grads,
            texts.rows[:, windows.ravel()],
            vector_grads.reshape(-1, self.settings.dim),
        )

    def _vectors(self, texts: Encoded) -> np.ndarray:
        vectors = self.embeddings.take(texts.rows[0], axis=0)
        for stem_rows in texts.rows[1:]:
            vectors += self.embeddings.take(stem_rows, axis=0)
        return np.vstack(
            [vectors, np.zeros((len(self.filters), self.settings.dim), vectors.dtype)]
        )

    def _responses(self, texts: Encoded, vectors: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (filter, position).

        Windows that start in padding are zeroed to prevent leakage between adjacent texts.
        """
        n_positions = len(vectors) - len(self.filters)
        activations = np.empty((len(self.filter_bias), n_positions), vectors.dtype)
        for start in range(0, n_positions, _POSITIONS_PER_BATCH):
            stop = min(start + _POSITIONS_PER_BATCH, n_positions)
            shifted = (
                vectors[start + offset : stop + offset].T
                for offset in range(len(self.filters))
            )
            activations[:, start:stop] = reduce(
                np.add, map(np.matmul, self.filters, shifted)
            )
        activations[:, np.flatnonzero(texts.rows[0] == 0)] = 0
        return activations


def train_cnn(strings: pa.Array, labels: np.ndarray, settings: CnnSettings) -> TextCnn:
    """Train a network on class-balanced mini-batches. Both labels must be present."""
    rng = np.random.default_rng(settings.seed)
    network = _init_network(strings, labels, settings, rng)
    dense_params = [
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
    ]
    adam = Adam(dense_params)
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(settings.steps):
        batch = np.concatenate(
            [rng.choice(ids, settings.batch_size // 2) for ids in indices_by_label]
        )
        dense_grads, rows, row_grads = _batch_gradients(network, strings, labels, batch)
        lr_decay = 1 - step / settings.steps
        adam.step(dense_grads, settings.learning_rate * lr_decay)
        for row_indices in rows:
            np.subtract.at(
                network.embeddings,
                row_indices,
                settings.embedding_rate * lr_decay * row_grads,
            )
        network.embeddings[0] = 0
    return network


def _batch_gradients(
    network: TextCnn, strings: pa.Array, labels: np.ndarray, batch: np.ndarray
) -> tuple[list, np.ndarray, np.ndarray]:
    """Compute the gradients of a batch's mean loss.

    Repeated samples are deduplicated and weighted, and very long texts are processed one at a time.
    """
    indices, counts = np.unique(batch, return_counts=True)
    strings, labels, weights = (
        strings.take(indices),
        labels[indices],
        counts / len(batch),
    )
    chunk_grads = (
        network.gradients(
            Encoded.of(strings[chunk], network.settings), labels[chunk], weights[chunk]
        )
        for chunk in chunk_slices(strings)
    )
    dense_grads, rows, row_grads = zip(*chunk_grads)
    return (
        [sum(grads) for grads in zip(*dense_grads)],
        np.hstack(rows),
        np.vstack(row_grads),
    )


def _filter_mask(settings: CnnSettings) -> np.ndarray:
    """Return a mask of the offsets that lie within each filter's width."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    return (np.arange(max(settings.widths))[:, None] < widths)[:, :, None]


def _init_network(
    strings: pa.Array,
    labels: np.ndarray,
    settings: CnnSettings,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialise random weights, with embedding dimension 0 set to each row's label 1 association.

    Max pooling learns only from the word with the highest activation, so it needs this warm start
    to find the few discriminative words in a long text.
    """
    association = _label_association(strings, labels, settings)
    embeddings = rng.standard_normal((len(association), settings.dim), np.float32)
    embeddings *= 0.01
    embeddings[:, 0] = association
    embeddings[0] = 0
    mask = _filter_mask(settings)
    filters = rng.normal(0, 0.3, (*mask.shape[:2], settings.dim)) * mask
    filters[0, :, 0] = np.abs(filters[0, :, 0]) + 1
    bias = np.zeros(mask.shape[1])
    output = np.abs(rng.normal(0, 0.3, mask.shape[1]))
    parameters = embeddings, filters, bias, output, np.zeros(1)
    return TextCnn(
        settings, *(values.astype(np.float32, copy=False) for values in parameters)
    )


def _label_association(
    strings: pa.Array, labels: np.ndarray, settings: CnnSettings
) -> np.ndarray:
    """Score from 0 to 1 how far a lower bound on P(label 1 | row) exceeds the base rate."""
    n_rows = (1 << settings.bucket_bits) + 1
    counts = np.zeros((2, n_rows))
    for chunk in chunk_slices(strings):
        texts = Encoded.of(strings[chunk], settings)
        pairs = distinct(
            (parent_indices(np.diff(texts.bounds)) * n_rows + texts.rows).ravel()
        )
        np.add.at(counts, (labels[chunk][pairs // n_rows], pairs % n_rows), 1)
    base_rate = counts[1].sum() / counts.sum()
    n_texts = np.maximum(counts.sum(axis=0), 1)
    # Lower bound of the Wilson score interval with z = 4.
    margin = 4 * np.sqrt(counts[0] * counts[1] / n_texts + 4)
    return np.maximum((counts[1] + 8 - margin) / (n_texts + 16) - base_rate, 0) / (
        1 - base_rate
    )
