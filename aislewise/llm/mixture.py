"""Expectation-maximisation (EM) for mixture proportions, vectorized over a batch of texts.

See Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents" (TACL 2014). `likelihoods` has one row per language and one column per text span.
`span_counts` holds the number of consecutive spans in each text, which must be at least one.
"""

import numpy as np

from aislewise.llm.arrays import lengths_to_offsets

_TOLERANCE = 1e-3


def infer_mixtures(
    likelihoods: np.ndarray, span_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return one column of language proportions per text, with zeros for unselected languages.

    Uses greedy forward selection. Languages are ranked by their proportion in the full mixture,
    then added in that order as long as each improves the log-likelihood by more than `penalty` plus
    half the log of the span count.
    """
    n_languages = len(likelihoods)
    n_texts = len(span_counts)
    full_mixture, _ = fit_proportions(
        likelihoods, span_counts, np.ones((n_languages, n_texts), bool)
    )
    ranked = np.argsort(-full_mixture, axis=0, kind="stable")

    selected = np.zeros(full_mixture.shape, bool)
    proportions = np.zeros_like(full_mixture)
    best_log_likelihood = np.full(n_texts, -np.inf)
    active_idx = np.arange(n_texts)
    for candidates in ranked:
        selected[candidates[active_idx], active_idx] = True
        trial, log_likelihood = fit_proportions(
            likelihoods, span_counts, selected[:, active_idx]
        )
        improved = (
            log_likelihood - best_log_likelihood[active_idx]
            > penalty + np.log(span_counts) / 2
        )
        if not improved.any():
            break
        likelihoods = likelihoods[:, np.repeat(improved, span_counts)]
        span_counts = span_counts[improved]
        active_idx = active_idx[improved]
        proportions[:, active_idx], best_log_likelihood[active_idx] = (
            trial[:, improved],
            log_likelihood[improved],
        )
    return proportions


def fit_proportions(
    likelihoods: np.ndarray, span_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood proportions of the allowed languages and their log-likelihood.

    Convergence is checked per text, so results do not depend on the other texts in the batch.
    """
    proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
    active_idx = np.arange(len(span_counts))
    active_likelihoods = likelihoods
    active_counts = span_counts
    while active_idx.size:
        updated = mean_posteriors(
            active_likelihoods, active_counts, proportions[:, active_idx]
        )
        changed = np.abs(updated - proportions[:, active_idx]).max(axis=0) > _TOLERANCE
        proportions[:, active_idx] = updated
        if not changed.all():
            active_idx = active_idx[changed]
            active_likelihoods = active_likelihoods[
                :, np.repeat(changed, active_counts)
            ]
            active_counts = active_counts[changed]
    marginals = (likelihoods * np.repeat(proportions, span_counts, axis=1)).sum(axis=0)
    return proportions, np.add.reduceat(
        np.log(marginals), lengths_to_offsets(span_counts)[:-1], dtype=float
    )


def mean_posteriors(
    likelihoods: np.ndarray, span_counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Run one EM step: compute each span's posterior over languages and average per text."""
    posteriors = likelihoods * np.repeat(priors, span_counts, axis=1)
    posteriors /= posteriors.sum(axis=0)
    return (
        np.add.reduceat(posteriors, lengths_to_offsets(span_counts)[:-1], axis=1)
        / span_counts
    )
