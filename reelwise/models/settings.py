"""Hyperparameters and defaults for the recommenders."""

from __future__ import annotations

from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for non-negative ALS; ``reg_param`` is scaled by the number of ratings.

    With ``implicit``, a rated pair means "watched" with confidence 1 plus its mean rating, and
    every other pair means "not watched" with confidence 1.
    """

    rank: int = 10
    iterations: int = 10
    reg_param: float = 0.1
    implicit: bool = False
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or not self.reg_param > 0:
            raise ValueError(f"rank, iterations and reg_param must be positive: {self}")

    @property
    def label(self) -> str:
        """A directory name that uniquely identifies these settings."""
        return "-".join(map(str, astuple(self)))


# Presets for the serving model, the untuned baseline it must outperform, and quick experiments.
SERVING_SETTINGS = AlsSettings(rank=30, iterations=10, reg_param=0.1)
BASELINE_SETTINGS = AlsSettings(rank=10, iterations=10, reg_param=0.1)
QUICK_SETTINGS = AlsSettings(rank=10, iterations=5, reg_param=0.01)
IMPLICIT_SETTINGS = AlsSettings(rank=30, iterations=10, reg_param=0.1, implicit=True)

# Hyperparameter grid and number of folds for cross-validation.
PARAM_GRID = tuple(
    AlsSettings(rank=rank, iterations=10, reg_param=reg_param)
    for rank in (5, 10, 20, 30)
    for reg_param in (0.1, 0.05, 0.01, 0.001)
)
NUM_FOLDS = 5

# A neighborhood size of 20, minus the user or movie itself.
NUM_NEIGHBORS = 19

# Number of movies per recommendation list.
NUM_RECOMMENDATIONS = 5
