"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

Sequences are stored concatenated, along with their `lengths`, and each timestep is vectorised
across sequences. An element has one categorical level per feature, and every level has a weight
for each label.
"""

from dataclasses import dataclass

import numpy as np

from aislewise.llm.arrays import lengths_to_offsets
from aislewise.llm.descent import minimise_lbfgs


@dataclass(frozen=True)
class LinearChainCrf:
    """CRF weights: `emission[feature, level, label]`, `transition[label, next]`, `start[label]`."""

    emission: np.ndarray
    transition: np.ndarray
    start: np.ndarray

    def scores(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return emission scores per element and label, adding start weights to first elements."""
        scores = sum(
            weights[levels] for weights, levels in zip(self.emission, features)
        )
        scores[lengths_to_offsets(lengths)[:-1][lengths > 0]] += self.start
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi. Ties go to the lower label."""
        best_scores = self.scores(features, lengths)
        timesteps = _indices_by_timestep(lengths)
        backpointers = np.zeros(best_scores.shape, np.int8)
        for indices in timesteps:
            path_scores = best_scores[indices - 1, :, None] + self.transition
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(timesteps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def marginals(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Compute label marginals, expected transition counts and log Z by forward-backward."""
        scores = self.scores(features, lengths)
        timesteps = _indices_by_timestep(lengths)
        max_scores = scores.max(axis=1)
        potentials = np.exp(scores - max_scores[:, None])
        transition_potentials = np.exp(self.transition)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for indices in timesteps:
            forward[indices] *= (
                _normalise_rows(forward[indices - 1]) @ transition_potentials
            )
        for indices in reversed(timesteps):
            backward[indices - 1] = _normalise_rows(
                (backward[indices] * potentials[indices]) @ transition_potentials.T
            )

        non_start_indices = np.concatenate([np.empty(0, int), *timesteps])
        alpha = forward[non_start_indices - 1]
        beta = backward[non_start_indices] * potentials[non_start_indices]
        alpha = alpha / (alpha @ transition_potentials * beta).sum(axis=1)[:, None]
        log_partition = (max_scores + np.log(forward.sum(axis=1))).sum()
        return (
            _normalise_rows(forward * backward),
            transition_potentials * (alpha.T @ beta),
            log_partition,
        )


def train_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    l2: float = 0.1,
) -> LinearChainCrf:
    """Fit a CRF by maximising the L2-penalised likelihood. `shape` is `(n_levels, n_labels)`."""
    n_levels, n_labels = shape
    start_indices = lengths_to_offsets(lengths)[:-1][lengths > 0]

    def build_model(weights: np.ndarray) -> LinearChainCrf:
        start, transition, emission = np.split(
            weights, [n_labels, n_labels + n_labels**2]
        )
        return LinearChainCrf(
            emission.reshape(-1, *shape), transition.reshape(n_labels, -1), start
        )

    def count_features(
        label_probs: np.ndarray, transition_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count for each weight, given each element's label probabilities."""
        emission_counts = [
            [np.bincount(levels, probs, n_levels) for probs in label_probs.T]
            for levels in features
        ]
        parts = (
            label_probs[start_indices].sum(axis=0),
            transition_counts,
            np.swapaxes(emission_counts, 1, 2),
        )
        return np.concatenate([part.ravel() for part in parts])

    one_hot = np.eye(n_labels)[labels]
    non_start_indices = np.setdiff1d(np.arange(len(labels)), start_indices)
    observed = count_features(
        one_hot, one_hot[non_start_indices - 1].T @ one_hot[non_start_indices]
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        *expected, log_partition = build_model(weights).marginals(features, lengths)
        loss = log_partition + weights @ (l2 / 2 * weights - observed)
        return loss, count_features(*expected) - observed + l2 * weights

    return build_model(minimise_lbfgs(loss_and_gradient, len(observed)))


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the element indices at each timestep, starting from the second."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    timesteps = np.arange(1, lengths.max(initial=0))
    n_active = np.searchsorted(-lengths[longest_first], -timesteps)
    return [starts[:count] + timestep for timestep, count in zip(timesteps, n_active)]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1)[:, None]
