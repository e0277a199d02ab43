"""Trial abuse signals: shared identifiers, signup bursts and repeated trials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from termwise.functions.columns import exprs, one_of
from termwise.models.lifecycle import CUSTOMER_WINDOW
from termwise.operators.sessions import with_session_start

# Maps each identifier type to its signup column.
IDENTIFIER_COLUMNS = {
    "device": "device_fingerprint",
    "payment": "payment_fingerprint",
    "ip": "ip_address",
}
# Values the signup form records for a missing identifier.
PLACEHOLDERS = ("", "unknown")

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:[.]{_OCTET}){{3}}\z"


def explode_identifiers(
    signups: DataFrame, kinds: Sequence[str] = tuple(IDENTIFIER_COLUMNS)
) -> DataFrame:
    """Unpivot each signup row into one row per `kind` and `identifier`, dropping missing and placeholder values."""
    stack_args = ", ".join(f"'{kind}', {IDENTIFIER_COLUMNS[kind]}" for kind in kinds)
    return signups.selectExpr(
        "signup_id",
        "customer_id",
        "started_at",
        f"stack({len(kinds)}, {stack_args}) AS (kind, identifier)",
    ).where(f"NOT {one_of('identifier', PLACEHOLDERS)}")


def find_shared_identifiers(signups: DataFrame) -> DataFrame:
    """Find devices, payment instruments and IP addresses used by more than one customer."""
    return (
        explode_identifiers(signups.distinct())
        .groupBy("kind", "identifier")
        .agg(
            *exprs(
                "count(DISTINCT customer_id) AS customers",
                "count(*) AS signups",
                "min(started_at) AS first_seen",
                "max(started_at) AS last_seen",
            )
        )
        .where("customers > 1")
    )


def with_subnet(signups: DataFrame) -> DataFrame:
    """Filter to signups with a valid IPv4 address and add its /24 network as `subnet`."""
    ipv4_signups = signups.where(f"ip_address RLIKE r'{_IPV4}'")
    return ipv4_signups.selectExpr(
        "*", "concat(substring_index(ip_address, '.', 3), '.0/24') AS subnet"
    )


def find_subnet_bursts(
    signups: DataFrame, gap_hours: int = 24, min_customers: int = 3
) -> DataFrame:
    """Find signup bursts per IPv4 /24 subnet with at least `min_customers` customers and no gap over `gap_hours`."""
    subnet_signups = with_subnet(
        signups.select(
            "signup_id", "customer_id", "started_at", "ip_address"
        ).distinct()
    )
    bursts = _find_signup_bursts(
        subnet_signups,
        "subnet",
        gap_hours,
        min_customers,
        "count(DISTINCT ip_address) AS addresses",
    )
    return bursts.withColumnsRenamed(
        {"session_start": "burst_start", "session_end": "burst_end"}
    )


def get_device_signups(signups: DataFrame) -> DataFrame:
    """Return the distinct signups whose device fingerprint is neither missing nor a placeholder."""
    valid_signups = signups.where(f"NOT {one_of('device_fingerprint', PLACEHOLDERS)}")
    return valid_signups.select(
        "signup_id", "customer_id", "started_at", "device_fingerprint"
    ).distinct()


def find_device_bursts(
    device_signups: DataFrame, gap_hours: int = 24, min_customers: int = 2
) -> DataFrame:
    """Find multi-customer bursts per device in the output of `get_device_signups`, with no gap over `gap_hours`."""
    return _find_signup_bursts(
        device_signups, "device_fingerprint", gap_hours, min_customers
    )


def find_trial_loops(changes: DataFrame, within_days: int = 60) -> DataFrame:
    """Find customers who cancelled a trial without paying and started another within `within_days` of its start."""

    def last_event_date_sql(condition: str) -> str:
        preceding_window = (
            f"{CUSTOMER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return f"max(IF({condition}, first_date, NULL)) OVER ({preceding_window})"

    is_loop = f"""trial_start_flag = 1 AND datediff(first_date, last_trial) <= {within_days}
        AND last_churn > last_trial AND (last_paid > last_trial) IS NOT TRUE"""
    return (
        changes.where("customer_id IS NOT NULL")
        .selectExpr(
            "*",
            f"{last_event_date_sql('trial_start_flag = 1')} AS last_trial",
            f"{last_event_date_sql('churn_flag = 1')} AS last_churn",
            f"{last_event_date_sql('is_active')} AS last_paid",
        )
        .selectExpr("*", f"IF({is_loop}, first_date, NULL) AS loop_date")
        .groupBy("customer_id")
        .agg(
            *exprs(
                "sum(trial_start_flag) AS trial_starts",
                "count(loop_date) AS loops",
                "min(loop_date) AS first_loop_date",
                "max(loop_date) AS last_loop_date",
                "count_if(is_active) > 0 AS ever_active",
            )
        )
        .where("loops > 0")
    )


def _find_signup_bursts(
    signups: DataFrame, key: str, gap_hours: int, min_customers: int, *extra_aggs: str
) -> DataFrame:
    base_aggs = (
        "max(started_at) AS session_end",
        "count(*) AS signups",
        "count(DISTINCT customer_id) AS customers",
    )
    return (
        with_session_start(signups, key, "started_at", gap_hours)
        .groupBy(key, "session_start")
        .agg(*exprs(*base_aggs, *extra_aggs))
        .where(f"customers >= {min_customers}")
    )
