"""Select a score threshold from a histogram that Spark aggregates over all rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs

NUM_BINS = 1 << 14


@dataclass(frozen=True)
class Histogram:
    """Cumulative counts of all `rows`, and of rows labeled `low` and `high`, below each evenly spaced bin edge in `cuts`."""

    cuts: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        score_sql: str,
        is_high_sql: str,
        min_score: float,
        max_score: float,
    ) -> Histogram:
        """Bin scores from `min_score` to `max_score`. `is_high_sql` gives each row's label, or null if it is unlabeled."""
        bin_sql = f"least(floor(({score_sql} - {min_score}D) / {(max_score - min_score) / NUM_BINS}D), {NUM_BINS - 1})"
        aggregations = exprs(
            "count(*)", f"count_if(NOT ({is_high_sql}))", f"count_if({is_high_sql})"
        )
        counts = np.zeros((NUM_BINS + 1, 3), np.int64)
        for bin_idx, *bin_counts in (
            df.groupBy(F.expr(bin_sql)).agg(*aggregations).collect()
        ):
            counts[bin_idx + 1] = bin_counts
        return cls(
            np.linspace(min_score, max_score, NUM_BINS + 1), *counts.cumsum(axis=0).T
        )

    @property
    def has_both_labels(self) -> bool:
        return bool(self.low[-1] and self.high[-1])

    def best_cut(self) -> float:
        """Return the threshold that misclassifies the fewest labeled rows, or the middle one if several tie."""
        errors = self.high + self.low[-1] - self.low
        return self._middle(errors == errors.min())

    def share_below(self, threshold: float) -> float:
        """Return the fraction of all rows below `threshold`, which must be one of `cuts`."""
        return float(
            self.rows[np.searchsorted(self.cuts, threshold)] / max(self.rows[-1], 1)
        )

    def quantile(self, fraction: float) -> float:
        """Return the threshold closest to this quantile, or the middle one if several tie. Equal scores are never split."""
        distance = np.abs(self.rows - fraction * self.rows[-1])
        return self._middle(distance == distance.min())

    def _middle(self, mask: np.ndarray) -> float:
        return float(self.cuts[mask][mask.sum() // 2])
