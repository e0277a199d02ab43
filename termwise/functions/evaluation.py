"""Aggregate expressions for evaluating binary classifiers."""

from __future__ import annotations

from pyspark.sql import Column

from termwise.functions.columns import exprs


def confusion_matrix(predicted: str, actual: str) -> list[Column]:
    """Return confusion matrix counts, false positive rate, precision and recall for two boolean columns."""
    true_positives = f"count_if({predicted} AND {actual})"
    false_positives = f"count_if({predicted} AND NOT {actual})"
    return exprs(
        f"{true_positives} AS true_positives",
        f"{false_positives} AS false_positives",
        f"count_if(NOT {predicted} AND {actual}) AS false_negatives",
        f"count_if(NOT {predicted} AND NOT {actual}) AS true_negatives",
        f"try_divide({false_positives}, count_if(NOT {actual})) AS false_positive_rate",
        f"try_divide({true_positives}, count_if({predicted})) AS precision_rate",
        f"try_divide({true_positives}, count_if({actual})) AS recall_rate",
    )
