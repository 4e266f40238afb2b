"""Registry of rating models by name, for jobs with a configurable model."""

from typing import Protocol

from pyspark.sql import DataFrame

from aislewise.models.baselines import fit_mean, fit_offsets
from aislewise.models.factors import fit_rating_factors
from aislewise.models.training import fit_network

FITTERS = {
    "baseline": fit_mean,
    "offsets": fit_offsets,
    "factors": fit_rating_factors,
    "neural": fit_network,
}


class RatingModel(Protocol):
    """The interface of a fitted rating model."""

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add a `prediction` column to the user-item pairs."""


def fit_model(name: str, interactions: DataFrame, **options) -> RatingModel:
    """Fit the named model, forwarding `options`. Raise `ValueError` if the name is unknown."""
    if name not in FITTERS:
        raise ValueError(f"There is no model {name}; choose from {', '.join(FITTERS)}")
    return FITTERS[name](interactions, **options)
