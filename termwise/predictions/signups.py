"""Trial signup features: how many signups share each identifier, and how far apart in time they are."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termwise.abuse.signals import IDENTIFIER_COLUMNS, explode_identifiers, with_subnet
from termwise.functions.columns import exprs
from termwise.operators.joins import join_dimension
from termwise.operators.rows import union_by_name
from termwise.predictions.scorecard import log2_bucket, build_feature_column

_IDENTIFIER_TYPES = (*IDENTIFIER_COLUMNS, "subnet", "customer")
# Cap on the signup count. An identifier shared more widely is a default value or a carrier, whatever its exact count.
_LARGE_GROUP_SIZE = 64


def build_signup_features(signups: DataFrame) -> DataFrame:
    """Return one row per signup with its `customer_id`, `started_at` and features (`traits`).

    For each identifier, the features are the number of signups that share it and the average days between
    them: a household shares a device over months, whereas an abuse ring reuses it within days.
    """
    deduplicated_df = signups.distinct()
    signup_columns = ("signup_id", "customer_id", "started_at")
    signup_identifiers = union_by_name(
        [
            explode_identifiers(deduplicated_df),
            with_subnet(deduplicated_df).selectExpr(
                *signup_columns, "'subnet' AS kind", "subnet AS identifier"
            ),
            deduplicated_df.selectExpr(
                *signup_columns, "'customer' AS kind", "customer_id AS identifier"
            ),
        ]
    )
    days_apart_sql = "try_divide(unix_seconds(max(started_at)) - unix_seconds(min(started_at)), 86400 * (count(*) - 1))"
    shared_identifiers = (
        signup_identifiers.groupBy("kind", "identifier")
        .agg(
            *exprs(
                f"least(count(*), {_LARGE_GROUP_SIZE}) AS signups",
                f"{days_apart_sql} AS days_apart",
            )
        )
        .where("signups > 1")
    )
    feature_exprs = {
        f"{kind}_{name}": f"max({value_sql}) FILTER (WHERE kind = '{kind}')"
        for kind in _IDENTIFIER_TYPES
        for name, value_sql in (
            ("signups", "coalesce(signups, 1)"),
            ("days_apart", "days_apart"),
        )
    }
    return (
        join_dimension(
            signup_identifiers, shared_identifiers, ["kind", "identifier"], "left"
        )
        .groupBy(*signup_columns)
        .agg(
            *exprs(
                *(f"{value_sql} AS {name}" for name, value_sql in feature_exprs.items())
            )
        )
        .select(
            *signup_columns,
            build_feature_column({name: log2_bucket(name) for name in feature_exprs}),
        )
    )
