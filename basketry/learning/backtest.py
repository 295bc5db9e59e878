"""Backtest results: predictions and their evaluation metrics on held-out orders."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    model: str
    predictions: DataFrame
    scores: Mapping[str, object]

    def reported(self) -> DataFrame:
        """Log the scores and return the predictions."""
        log.info(
            "%s: %s",
            self.model,
            ", ".join(f"{name} {score}" for name, score in self.scores.items()),
        )
        return self.predictions
