"""Data quality checks declared for each model."""

from __future__ import annotations

from termwise.areas.sales import STAGES
from termwise.functions.status import STATUSES
from termwise.models import attribution, end_of_day, lifecycle, metrics
from termwise.quality.checks import (
    accepted_values,
    invariant,
    non_negative,
    not_null,
    unique,
    unique_combination,
)

# Event names the product is expected to emit.
EVENT_NAMES = ("signup", "start_trial", "purchase")
CHANNEL_GROUPS = ("paid", "organic")

STATUS_CHECK = accepted_values("status", STATUSES)
EVENT_NAME_CHECK = accepted_values("event_name", EVENT_NAMES)
UNIQUE_CUSTOMER_DAY_CHECK = unique_combination(
    "customer_id", "date", name="no_duplicate_customer_day"
)
NON_NEGATIVE_MRR_CHECK = non_negative("mrr")

# Order matters in the staging models: a quarantined row is labelled with the first check that it fails.
CHECKS = {
    "stage_subscriptions": (
        not_null("subscription_id"),
        not_null("customer_id"),
        not_null("status"),
        STATUS_CHECK,
        not_null("updated_at"),
    ),
    "stage_transactions": (
        not_null("transaction_id"),
        unique("transaction_id"),
        not_null("customer_id"),
        accepted_values("type", ["purchase"]),
    ),
    "stage_marketing_spend": (
        not_null("spend_date"),
        not_null("campaign"),
        not_null("cost"),
        unique_combination("spend_date", "campaign"),
    ),
    "stage_events": (not_null("user_id"), not_null("event_name"), EVENT_NAME_CHECK),
    end_of_day.NAME: (
        not_null("customer_id"),
        not_null("date"),
        not_null("status"),
        STATUS_CHECK,
        accepted_values("is_active", [True, False]),
        accepted_values("is_trial", [True, False]),
        unique_combination("customer_id", "date"),
        UNIQUE_CUSTOMER_DAY_CHECK,
        NON_NEGATIVE_MRR_CHECK,
    ),
    lifecycle.NAME: (
        not_null("customer_id"),
        not_null("date"),
        accepted_values("new_vs_returning_customer_flag", lifecycle.CUSTOMER_CLASSES),
    ),
    attribution.MODEL_NAME: (
        not_null("customer_id"),
        unique("customer_id"),
        accepted_values("first_touch_channel_group", CHANNEL_GROUPS),
        accepted_values("trial_channel_group", CHANNEL_GROUPS),
        accepted_values("purchase_channel_group", CHANNEL_GROUPS),
    ),
    metrics.NAME: (
        not_null("date"),
        unique("date"),
        not_null("daily_active_subscriptions"),
        not_null("trial_to_paid_conversion_rate"),
    ),
    "stage_support_tickets": (
        not_null("ticket_id"),
        not_null("opened_at"),
        not_null("updated_at"),
    ),
    "support_ticket_sla": (
        unique_combination("ticket_id"),
        not_null("customer_id"),
        accepted_values("priority", ["urgent", "high", "normal", "low"]),
        invariant("resolved_at", "resolved_at >= opened_at"),
    ),
    "support_ticket_backlog": (
        unique_combination("date"),
        invariant("overdue_tickets", "overdue_tickets <= open_tickets"),
    ),
    "support_issue_drivers": (
        unique_combination("month", "plan_id", "topic"),
        invariant("customers", "customers <= tickets"),
    ),
    "stage_sales_opportunities": (
        not_null("opportunity_id"),
        not_null("changed_at"),
        accepted_values("stage", STAGES),
    ),
    "sales_stage_history": (
        unique_combination("opportunity_id", "spell_no"),
        not_null("customer_id"),
        accepted_values("stage", STAGES),
        invariant("amount", "amount >= 0"),
    ),
    "sales_win_loss": (
        unique_combination("level", "month", "country", "channel", "owner"),
        invariant("win_rate", "win_rate <= 1"),
    ),
    "open_opportunities_daily": (
        unique_combination("date", "stage"),
        invariant("stale_opportunities", "stale_opportunities <= opportunities"),
    ),
}
