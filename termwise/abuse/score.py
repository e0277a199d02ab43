"""Rule-based abuse risk scoring, recommended product actions and false positive evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termwise.abuse.signals import IDENTIFIER_COLUMNS, explode_identifiers
from termwise.functions.columns import exprs
from termwise.functions.dates import local_date, month_start
from termwise.functions.evaluation import confusion_matrix
from termwise.operators.joins import join_dimension
from termwise.operators.rows import union_by_name
from termwise.operators.sessions import with_session_start

RISK_SIGNALS = (*(f"{kind}_reused" for kind in IDENTIFIER_COLUMNS), "repeat_trial")
# Product actions for risk scores of 0, 1, 2, and 3 or more.
ACTIONS = ("allow", "limit", "review", "delay_features")


def compute_risk_scores(signups: DataFrame, repeat_days: int = 60) -> DataFrame:
    """Return one row per signup with its point-in-time risk signals, their count as the score, and an action.

    An identifier is reused if another customer used it strictly earlier. This depends only on the
    first two customers of each identifier, so no pairwise comparison of signups is needed.
    """
    identifier_uses = explode_identifiers(signups)
    # Spark applies the top-2 limit within each task before the window shuffle.
    earliest_uses = (
        identifier_uses.groupBy("kind", "identifier", "customer_id")
        .agg(*exprs("min(started_at) AS since"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY kind, identifier ORDER BY since, customer_id) AS place",
        )
        .where("place <= 2")
        .groupBy("kind", "identifier")
        .agg(
            *exprs(
                "min_by(customer_id, place) AS first_customer",
                "min(since) AS first_use",
                "max(IF(place = 2, since, NULL)) AS second_use",
            )
        )
        .where("second_use IS NOT NULL")
    )
    reused_identifiers = (
        join_dimension(identifier_uses, earliest_uses, ["kind", "identifier"])
        .where("started_at > IF(customer_id = first_customer, second_use, first_use)")
        .select("signup_id", "customer_id", "started_at", "kind")
    )
    # Sessionize each customer's signups: a trial is a repeat if and only if it starts after its session does.
    sessionized = with_session_start(
        signups.select("signup_id", "customer_id", "started_at"),
        "customer_id",
        "started_at",
        24 * repeat_days,
    )
    actions_sql = ", ".join(f"'{action}'" for action in ACTIONS)
    return (
        union_by_name([sessionized, reused_identifiers])
        .groupBy("signup_id", "customer_id", "started_at")
        .agg(
            *exprs(
                *(
                    f"count_if(kind = '{kind}') > 0 AS {kind}_reused"
                    for kind in IDENTIFIER_COLUMNS
                ),
                "started_at > min(session_start) AS repeat_trial",
            )
        )
        .selectExpr(
            "*",
            f"{' + '.join(f'int({signal})' for signal in RISK_SIGNALS)} AS risk_score",
        )
        .selectExpr(
            "*", f"elt(least(risk_score + 1, {len(ACTIONS)}), {actions_sql}) AS action"
        )
    )


def compute_error_rates(
    scores: DataFrame, reviews: DataFrame, timezone: str = "UTC"
) -> DataFrame:
    """Compute the confusion matrix of flagged signups against review labels, by month and score threshold."""
    return (
        scores.join(reviews, "signup_id")
        .selectExpr("*", f"explode(sequence(1, {len(RISK_SIGNALS)})) AS threshold")
        .selectExpr("*", "risk_score >= threshold AS flagged")
        .groupBy(
            month_start(local_date("started_at", timezone)).alias("month"), "threshold"
        )
        .agg(*confusion_matrix("flagged", "is_abuse"))
    )
