"""The dense layers of the rating network: a few thousand parameters replicated to every task."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

HIDDEN_UNITS = 64

# Number of user-item pairs scored at once, sized to fit in the CPU cache.
_PAIRS_PER_CHUNK = 512


class DenseLayers(NamedTuple):
    """`output . relu(hidden . [user; item])`, with one row per unit and the bias column last."""

    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def seeded(cls, embedding_dim: int, seed: int) -> "DenseLayers":
        """Initialise weights and biases uniformly within 1 / sqrt(fan_in) of zero."""
        rng = np.random.default_rng(seed)

        def init_layer(n_units: int, fan_in: int) -> np.ndarray:
            return rng.uniform(-1, 1, (n_units, fan_in + 1)) / np.sqrt(fan_in)

        return cls(
            init_layer(HIDDEN_UNITS, 2 * embedding_dim), init_layer(1, HIDDEN_UNITS)
        )

    @classmethod
    def from_units(cls, units: Iterable[tuple], embedding_dim: int) -> "DenseLayers":
        """Build from `layer, unit, weights, bias` records. Raise `ValueError` on wrong shapes."""
        units = sorted(units)
        expected = [(1, unit, 2 * embedding_dim) for unit in range(HIDDEN_UNITS)]
        expected.append((2, 0, HIDDEN_UNITS))
        if [
            (layer, unit, len(weights)) for layer, unit, weights, _ in units
        ] != expected:
            raise ValueError(
                f"The layers do not fit vectors of embedding_dim {embedding_dim}"
            )
        rows = [[*weights, bias] for _, _, weights, bias in units]
        return cls(np.array(rows[:-1]), np.array(rows[-1:]))

    def units(self) -> list[tuple]:
        """Return the layers as `layer, unit, weights, bias` records."""
        return [
            (layer, unit, row[:-1].tolist(), float(row[-1]))
            for layer, matrix in enumerate(self, start=1)
            for unit, row in enumerate(matrix)
        ]

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = inputs @ self.hidden[:, :-1].T
        activations += self.hidden[:, -1]
        np.maximum(activations, 0, out=activations)
        return (
            activations,
            np.einsum("ij,j->i", activations, self.output[0, :-1]) + self.output[0, -1],
        )

    def score(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Score user-item pairs row by row in double precision.

        The last chunk is padded so every matrix product has the same shape. BLAS libraries choose
        their kernel by shape, and identical pairs must get bitwise identical scores.
        """
        n, dim = users.shape
        inputs = np.zeros((_PAIRS_PER_CHUNK, 2 * dim))
        scores = np.empty(n)
        for start in range(0, n, _PAIRS_PER_CHUNK):
            chunk = slice(start, start + _PAIRS_PER_CHUNK)
            size = min(_PAIRS_PER_CHUNK, n - start)
            inputs[:size, :dim], inputs[:size, dim:] = users[chunk], items[chunk]
            scores[chunk] = self._forward(inputs)[1][:size]
        return scores

    def score_grid(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Score every combination of the given users and items.

        The hidden layer is applied to each side once. Since relu(u + i) = max(u, -i) + i, a pair
        then costs one maximum and one short dot product.
        """
        dim, weights = users.shape[1], self.output[0, :-1]
        user_proj = users @ self.hidden[:, :dim].T + self.hidden[:, -1]
        neg_item_proj = -(items @ self.hidden[:, dim:-1].T)
        step = max(1, _PAIRS_PER_CHUNK // len(items))
        scores = np.empty((len(users), len(items)))
        for start in range(0, len(users), step):
            chunk = slice(start, start + step)
            scores[chunk] = np.maximum(user_proj[chunk, None], neg_item_proj) @ weights
        return scores + (self.output[0, -1] - neg_item_proj @ weights)

    def loss(self, inputs: np.ndarray, ratings: np.ndarray) -> float:
        """Return the mean squared error of a batch."""
        return float(np.mean(np.square(self._forward(inputs)[1] - ratings)))

    def gradients(
        self, inputs: np.ndarray, ratings: np.ndarray
    ) -> tuple["DenseLayers", np.ndarray]:
        """Return the gradients of the mean squared error with respect to the layers and inputs."""
        return self.loss_and_gradients(inputs, ratings)[1:]

    def loss_and_gradients(
        self, inputs: np.ndarray, ratings: np.ndarray
    ) -> tuple[float, "DenseLayers", np.ndarray]:
        """Compute `loss` and `gradients` with a single forward pass."""
        activations, predictions = self._forward(inputs)
        errors = predictions - ratings
        grad_output = (2 / len(ratings) * errors)[:, None]
        grad_hidden = grad_output * self.output[:, :-1]
        grad_hidden *= activations > 0

        def layer_gradient(
            grad_units: np.ndarray, layer_inputs: np.ndarray
        ) -> np.ndarray:
            return np.column_stack(
                [grad_units.T @ layer_inputs, grad_units.sum(axis=0)]
            )

        grad_layers = DenseLayers(
            layer_gradient(grad_hidden, inputs),
            layer_gradient(grad_output, activations),
        )
        return (
            float(np.mean(np.square(errors))),
            grad_layers,
            grad_hidden @ self.hidden[:, :-1],
        )
