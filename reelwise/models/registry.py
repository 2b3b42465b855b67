"""Versioned factor model registry that serves the latest published version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from reelwise.models.factors import FactorModel
from reelwise.sources import files
from reelwise.sources.tables import get_latest_model_dir, get_next_model_dir


@dataclass(frozen=True)
class ModelRegistry:
    """Stages a model as a candidate, then publishes it atomically.

    Every job that uses ``path`` as its data directory reads the current model.
    """

    spark: SparkSession
    path: str

    def propose(self, model: FactorModel) -> FactorModel:
        """Save ``model`` as the candidate, overwriting any previous one, and return the copy."""
        return model.write(get_next_model_dir(self.spark, self.path))

    def publish(self) -> None:
        """Promote the candidate to the current model. Fails if the candidate is incomplete."""
        candidate_dir = get_next_model_dir(self.spark, self.path)
        FactorModel.load(self.spark, candidate_dir)
        files.commit(self.spark, candidate_dir)

    def current(self) -> FactorModel | None:
        """Load the latest published model, or return None if there is none."""
        latest_dir = get_latest_model_dir(self.spark, self.path)
        return FactorModel.load(self.spark, latest_dir) if latest_dir else None
