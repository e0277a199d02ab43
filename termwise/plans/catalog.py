"""Catalog of published models, with their inputs, materialization and ownership."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from termwise.areas import sales, support
from termwise.models import attribution, end_of_day, lifecycle, metrics, staging
from termwise.operators.skew import reduce_by_key
from termwise.operators.spans import (
    collapse_days_unpartitioned,
    to_single_day_spans,
    collapse_days,
)
from termwise.settings import Settings

# Selectors that restrict a build to a subset of models. Some domains and areas are reserved and have no models yet.
_SELECTOR_GROUPS = {
    "layer": ("staging", "intermediate", "marts"),
    "domain": (
        "subscriptions",
        "growth",
        "billing",
        "marketing",
        "product",
        "sales",
        "account_management",
        "finance",
        "support",
    ),
    "area": (
        "sales",
        "marketing",
        "account_management",
        "finance",
        "support",
        "product",
        "executive",
        "shared",
    ),
}
SELECTORS = tuple(
    f"{kind}:{value}" for kind, values in _SELECTOR_GROUPS.items() for value in values
)


@dataclass(frozen=True)
class Model:
    """Definition of a published model.

    Attributes:
        domain: The subject domain that the model's logic belongs to.
        area: The business area that owns the model.
        reads: The raw feeds or upstream models that it depends on.
        derive: Transformation that takes the settings and those inputs. Returns the model's rows or, for the
            incremental model, the subscription versions from which its daily rows are computed.
        in_parts: Whether the inputs are loaded with `Table.read_parts`. If so, they must be stored tables.
    """

    name: str
    layer: str
    domain: str
    area: str
    materialization: Literal["view", "incremental", "table"]
    reads: tuple[str, ...]
    derive: Callable[..., DataFrame]
    in_parts: bool = False


def _build_staged_subscriptions(settings: Settings, raw: DataFrame) -> DataFrame:
    return reduce_by_key(
        raw, "customer_id", partial(staging.subscriptions, timezone=settings.timezone)
    )


def _build_staged_events(settings: Settings, raw: DataFrame) -> DataFrame:
    return reduce_by_key(
        raw, "user_id", partial(staging.events, timezone=settings.timezone)
    )


def _build_enriched_days(settings: Settings, days: list[DataFrame]) -> DataFrame:
    states = collapse_days([part.drop("updated_at") for part in days], "customer_id")
    return lifecycle.enriched_days(
        lifecycle.with_lifecycle_changes(states, settings.reactivation_days)
    )


def _build_attribution(
    settings: Settings, events: DataFrame, purchases: DataFrame
) -> DataFrame:
    touches = attribution.touches(events)
    return attribution.user_attribution(
        touches, purchases, settings.attribution_days, clustered=True
    )


def _build_kpis(
    settings: Settings, enriched: DataFrame, spend: DataFrame, attributed: DataFrame
) -> DataFrame:
    return metrics.daily_kpis(
        lifecycle.days_to_change_spans(enriched),
        spend,
        attributed,
        settings.ltv_window_days,
    )


def _build_issue_drivers(
    _settings: Settings, tickets: DataFrame, days: DataFrame
) -> DataFrame:
    return support.summarize_issue_drivers(
        tickets,
        collapse_days_unpartitioned(
            days.select("customer_id", "date", "plan_id"), "customer_id"
        ),
    )


# The eight core models, in dependency order.
MODELS = (
    Model(
        "stage_subscriptions",
        layer="staging",
        domain="billing",
        area="finance",
        materialization="view",
        reads=("raw_subscriptions",),
        derive=_build_staged_subscriptions,
    ),
    Model(
        "stage_transactions",
        layer="staging",
        domain="billing",
        area="finance",
        materialization="view",
        reads=("raw_transactions",),
        derive=lambda settings, raw: staging.purchases(raw, settings.timezone),
    ),
    Model(
        "stage_marketing_spend",
        layer="staging",
        domain="marketing",
        area="marketing",
        materialization="view",
        reads=("raw_marketing_spend",),
        derive=lambda _, raw: staging.spend(raw),
    ),
    Model(
        "stage_events",
        layer="staging",
        domain="product",
        area="product",
        materialization="view",
        reads=("raw_events",),
        derive=_build_staged_events,
    ),
    Model(
        end_of_day.NAME,
        layer="intermediate",
        domain="subscriptions",
        area="account_management",
        materialization="incremental",
        reads=("stage_subscriptions",),
        derive=lambda _, versions: versions,
    ),
    Model(
        lifecycle.NAME,
        layer="intermediate",
        domain="subscriptions",
        area="account_management",
        materialization="table",
        reads=(end_of_day.NAME,),
        derive=_build_enriched_days,
        in_parts=True,
    ),
    Model(
        attribution.MODEL_NAME,
        layer="marts",
        domain="growth",
        area="marketing",
        materialization="table",
        reads=("stage_events", "stage_transactions"),
        derive=_build_attribution,
    ),
    Model(
        metrics.NAME,
        layer="marts",
        domain="subscriptions",
        area="account_management",
        materialization="table",
        reads=(lifecycle.NAME, "stage_marketing_spend", attribution.MODEL_NAME),
        derive=_build_kpis,
    ),
)

_support_model = partial(
    Model, domain="support", area="support", layer="marts", materialization="table"
)
_sales_model = partial(
    Model, domain="sales", area="sales", layer="marts", materialization="table"
)

# These models require additional feeds, and are built only when their domain or area is selected.
AREA_MODELS = (
    _support_model(
        "stage_support_tickets",
        layer="staging",
        materialization="view",
        reads=("raw_support_tickets",),
        derive=lambda _, raw: support.stage_tickets(raw),
    ),
    _support_model(
        "support_ticket_sla",
        layer="intermediate",
        reads=("stage_support_tickets",),
        derive=lambda settings, versions: support.compute_ticket_sla(
            versions, settings.as_of
        ),
    ),
    _support_model(
        "support_ticket_backlog",
        reads=("support_ticket_sla", lifecycle.NAME),
        derive=lambda settings, tickets, days: support.compute_daily_backlog(
            tickets, to_single_day_spans(days), settings.as_of
        ),
    ),
    _support_model(
        "support_issue_drivers",
        reads=("support_ticket_sla", end_of_day.NAME),
        derive=_build_issue_drivers,
    ),
    _sales_model(
        "stage_sales_opportunities",
        layer="staging",
        materialization="view",
        reads=("raw_sales_opportunities",),
        derive=lambda _, raw: sales.stage_deal_changes(raw),
    ),
    _sales_model(
        "sales_stage_history",
        layer="intermediate",
        reads=("stage_sales_opportunities",),
        derive=lambda settings, deal_changes: sales.build_stage_history(
            deal_changes, settings.as_of
        ),
    ),
    _sales_model(
        "sales_win_loss",
        reads=("sales_stage_history", "raw_customers"),
        derive=lambda _, stage_history, raw_customers: sales.summarize_win_loss(
            stage_history, staging.customers(raw_customers)
        ),
    ),
    _sales_model(
        "open_opportunities_daily",
        reads=("stage_sales_opportunities",),
        derive=lambda settings, deal_changes: sales.summarize_open_deals(
            deal_changes, settings.as_of
        ),
    ),
)


def select(selector: str | None) -> list[Model]:
    """The models of a selector such as "domain:growth" or "area:sales".

    None means the core models, and a selector such as "layer:marts" those of one layer.
    """
    if selector is None:
        return list(MODELS)
    if selector not in SELECTORS:
        raise ValueError(
            f"unknown selector {selector!r}; use one of {', '.join(SELECTORS)}"
        )
    kind, value = selector.split(":")
    candidates = MODELS if kind == "layer" else (*MODELS, *AREA_MODELS)
    return [model for model in candidates if getattr(model, kind) == value]
