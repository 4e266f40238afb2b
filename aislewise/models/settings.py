"""How the rating network is trained."""

from dataclasses import dataclass

from aislewise.functions.seeded import DEFAULT_SEED
from aislewise.operators.sampling import DEFAULT_BATCH_SIZE, DEFAULT_VALIDATION_FRACTION


@dataclass(frozen=True)
class TrainingSettings:
    """Together with the rows, these fix the trained model; the cluster has no influence.

    `epochs` is an upper limit: training stops after `patience` epochs in a row without a new lowest
    validation error. `vector_scale` is the deviation of new random vectors. `shards` is the number
    of tasks that train side by side; there are more if a shard would not fit in a task. Their
    copies are averaged `merges` times per epoch; more come closer to one machine, at one job each.
    With `dense_adam`, momentum keeps moving the vectors that a batch does not use.
    """

    embedding_dim: int = 32
    learning_rate: float = 0.001
    epochs: int = 10
    batch_size: int = DEFAULT_BATCH_SIZE
    patience: int = 2
    validation_fraction: float = DEFAULT_VALIDATION_FRACTION
    seed: int = DEFAULT_SEED
    vector_scale: float = 1.0
    shards: int = 4
    merges: int = 1
    dense_adam: bool = False

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if name not in ("seed", "dense_adam") and not value > 0:
                raise ValueError(f"{name} must be positive, not {value}")


# The settings of the model that the training stage makes for production.
PRODUCTION_SETTINGS = TrainingSettings(
    embedding_dim=64, epochs=20, patience=3, shards=8
)
