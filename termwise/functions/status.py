"""Subscription statuses, with their categories and priorities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwise.functions.columns import ColumnOrName, column

# Priority of each billing status. If several apply on the same day, the lowest number takes precedence.
STATUS_PRIORITY = {"active": 1, "trialing": 2, "non_renewing": 3, "cancelled": 4}
OTHER_STATUS_PRIORITY = 99

STATUSES = tuple(STATUS_PRIORITY)
PAYING_STATUSES = ("active", "non_renewing")
LIVE_STATUSES = (*PAYING_STATUSES, "trialing")
NOTICE_STATUSES = ("non_renewing", "cancelled")


def status_priority(status: ColumnOrName) -> Column:
    """Return the priority of a lowercase status. Unknown and null statuses rank last."""
    status_col = column(status)
    priority_cases = [
        F.when(status_col == name, priority)
        for name, priority in STATUS_PRIORITY.items()
    ]
    return F.coalesce(*priority_cases, F.lit(OTHER_STATUS_PRIORITY))
