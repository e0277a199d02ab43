"""Metrics for evaluating predicted probabilities against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termwise.functions.columns import exprs


def evaluate_predictions(
    scored_df: DataFrame, probability_col: str, label_col: str, threshold: float = 0.5
) -> DataFrame:
    """Return one row with the ROC AUC, Brier score, and false positive rate, precision and recall at `threshold`.

    Rows with a null label are excluded. Probabilities are rounded to six decimal places, which limits the
    unpartitioned ranking window to about a million rows.
    """
    predicted_positive = f"score >= {threshold}"
    return (
        scored_df.where(f"{label_col} IS NOT NULL")
        .groupBy(*exprs(f"round({probability_col}, 6) AS score"))
        .agg(
            *exprs(f"count_if({label_col}) AS yes", f"count_if(NOT {label_col}) AS no")
        )
        .selectExpr("*", "sum(no) OVER (ORDER BY score) - no / 2 AS outranked")
        .selectExpr(
            "coalesce(sum(yes), 0) AS positives",
            "coalesce(sum(no), 0) AS negatives",
            "try_divide(sum(yes * outranked), double(sum(yes)) * sum(no)) AS roc_auc",
            "try_divide(sum(yes * pow(1 - score, 2) + no * pow(score, 2)), sum(yes + no)) AS brier_score",
            f"{threshold}D AS threshold",
            f"try_divide(sum(IF({predicted_positive}, no, 0)), sum(no)) AS false_positive_rate",
            f"try_divide(sum(IF({predicted_positive}, yes, 0)), sum(IF({predicted_positive}, yes + no, 0))) AS precision_rate",
            f"try_divide(sum(IF({predicted_positive}, yes, 0)), sum(yes)) AS recall_rate",
        )
    )
