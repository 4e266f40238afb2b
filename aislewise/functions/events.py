"""Shop event types and their implicit-feedback weights."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Implicit rating for each known event type, ordered from weakest to strongest signal.
EVENT_WEIGHTS = {"view": 1.0, "addtocart": 2.0, "transaction": 3.0}

# The same ratings scaled to [0, 1], the range the models predict.
SCALED_WEIGHTS = {"view": 0.0, "addtocart": 0.5, "transaction": 1.0}

VIEW, CART, PURCHASE = EVENT_WEIGHTS


def event_weight(event: Column, weights: Mapping[str, float] = EVENT_WEIGHTS) -> Column:
    """Map an event name to its weight by exact match. Unknown names map to null."""
    cases = [F.when(event == name, float(weight)) for name, weight in weights.items()]
    return F.coalesce(*cases, F.lit(None).cast("double"))
