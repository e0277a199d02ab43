"""Job entry points that each build one business report from a directory of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwise.marts import (
    accounts,
    credit,
    executive,
    finance,
    marketing,
    payments,
    product,
)
from termwise.models import metrics, snapshot
from termwise.models.derived import Models
from termwise.settings import DEFAULT_SETTINGS, Settings
from termwise.sources.warehouse import Warehouse


def executive_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Roll up the daily KPIs by month for leadership.

    If `warehouse_dir` is set, read only the KPI table published there, which must already exist.
    """
    if warehouse_dir:
        return executive.monthly_summary(
            Warehouse(spark, warehouse_dir).table(metrics.NAME).read()
        )
    return executive.monthly_summary(Models.open(spark, data_dir, settings).daily_kpis)


def mrr_bridge_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down the monthly change in MRR into new, reactivation, expansion, contraction and churn."""
    return finance.mrr_bridge(
        Models.open(spark, data_dir, settings).states, settings.as_of
    )


def transaction_mrr_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile payments with accrued MRR per customer and month, to find unpaid terms and unmatched payments."""
    models = Models.open(spark, data_dir, settings)
    return finance.reconciliation(models.changes, models.purchases, settings.as_of)


def revenue_recognition_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly billed, recognised and deferred revenue, amortising each purchase over its term."""
    models = Models.open(spark, data_dir, settings)
    return finance.revenue_recognition(models.purchases, models.states, settings.as_of)


def revenue_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate monthly revenue and buyers by country and acquisition channel, with subtotals."""
    models = Models.open(spark, data_dir, settings)
    return finance.segment_revenue(models.purchases, models.customers)


def net_revenue_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly revenue net of refunds and chargebacks, which the purchase-based reports ignore."""
    return payments.net_revenue(
        Models.open(spark, data_dir, settings).payments, settings.as_of
    )


def failed_payment_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how many of each month's failed payments were recovered within two weeks, and the amount lost."""
    return payments.compute_payment_recovery(
        Models.open(spark, data_dir, settings).payments, settings.as_of
    )


def purchases_with_snapshot_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each purchase to its point-in-time subscription version from the export history."""
    models = Models.open(spark, data_dir, settings)
    history = snapshot.build_history_from_exports(models.feeds["subscription_exports"])
    hot_key_filter = models.feeds.hot_customers(
        "raw_transactions", "subscription_exports"
    )
    return finance.purchases_with_state(models.purchases, history, hot_key_filter)


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute customer and net revenue retention for each monthly cohort of paying customers."""
    return accounts.compute_cohort_retention(
        Models.open(spark, data_dir, settings).states, settings.as_of
    )


def renewal_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report MRR due for renewal by week and plan, and the portion from customers who gave notice."""
    models = Models.open(spark, data_dir, settings)
    return accounts.summarize_renewals(models.current_states, models.newest_versions)


def at_risk_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List paying accounts with a churn risk signal: cancellation notice, a downgrade or inactivity."""
    models = Models.open(spark, data_dir, settings)
    return accounts.at_risk(
        models.changes,
        models.newest_versions,
        models.touches_with_repeats,
        settings.as_of,
    )


def plan_migrations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report monthly plan migrations and their net MRR impact."""
    return accounts.summarize_plan_migrations(
        Models.open(spark, data_dir, settings).changes
    )


def subscription_survival(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute survival curves of paying customers up to first churn, for paid and organic acquisition."""
    models = Models.open(spark, data_dir, settings)
    return accounts.compute_survival_curves(models.changes, models.acquisitions)


def churn_winback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report win-backs of paying customers by churn month, with time to reactivation and regained MRR."""
    return accounts.summarize_winbacks(Models.open(spark, data_dir, settings).changes)


def approx_rolling_active_subscriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count distinct subscriptions active on each day and in the trailing 30 days."""
    return accounts.rolling_active_subscriptions(
        Models.open(spark, data_dir, settings).states, settings.as_of
    )


def trial_cohort_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track the outcomes of each weekly trial cohort, which the KPI table's same-day rate cannot show."""
    return product.summarize_trial_cohorts(
        Models.open(spark, data_dir, settings).changes
    )


def conversion_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the ordered funnel from signup to trial to purchase, by signup month and channel group."""
    models = Models.open(spark, data_dir, settings)
    return product.compute_conversion_funnel(
        models.touches_with_repeats, models.purchases
    )


def activation_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute week-by-week retention and trial activation for each weekly signup cohort."""
    return product.compute_activation_cohorts(
        Models.open(spark, data_dir, settings).touches_with_repeats, settings.as_of
    )


def user_stickiness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily, weekly and monthly active users (DAU, WAU, MAU) for each day, to measure stickiness."""
    return product.compute_stickiness(
        Models.open(spark, data_dir, settings).touches_with_repeats, settings.as_of
    )


def campaign_efficiency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each campaign's spend with the customers and revenue attributed to it by first touch."""
    models = Models.open(spark, data_dir, settings)
    return marketing.compute_campaign_returns(
        models.spend, models.entry_touches, models.purchases
    )


def channel_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the monthly share of each source and medium among first, trial and purchase touches."""
    return marketing.compute_source_shares(
        Models.open(spark, data_dir, settings).user_attribution, settings.timezone
    )


def channel_payback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute CAC and payback months per channel and month, from the manually maintained tables."""
    models = Models.open(spark, data_dir, settings)
    channel_spend = models.feeds["raw_channel_spend"]
    subscription_events = models.feeds["raw_subscription_events"]
    return marketing.compute_cac_payback(
        models.customers, channel_spend, subscription_events
    )


def cohort_lifetime_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute realised LTV for each monthly acquisition cohort, for comparison with the estimated LTV."""
    models = Models.open(spark, data_dir, settings)
    return marketing.compute_realised_ltv(
        models.acquisitions, models.purchases, settings.as_of
    )


def approx_campaign_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Store a distinct-user sketch per campaign and month, and use them to estimate reach at every rollup level."""
    sketches = marketing.build_reach_sketches(
        Models.open(spark, data_dir, settings).events
    )
    return marketing.estimate_reach(
        Warehouse(spark, output_dir).store("campaign_reach_sketches", sketches)
    )


def approx_time_to_purchase(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate percentiles of the time from first touch to first purchase, by source."""
    models = Models.open(spark, data_dir, settings)
    return marketing.estimate_time_to_purchase(
        models.entry_touches, models.first_purchases
    )


def multi_purchase_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute every purchase, including repeat purchases, to a marketing touch."""
    models = Models.open(spark, data_dir, settings)
    hot_key_filter = models.feeds.hot_customers("raw_events", "raw_transactions")
    return credit.attribute_all_purchases(
        models.touches_with_repeats,
        models.purchases,
        settings.attribution_days,
        hot_key_filter,
    )


def multi_touch_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split credit for first purchases across the preceding touches, to reveal channels that only assist."""
    return credit.compute_multi_touch_credit(
        Models.open(spark, data_dir, settings).purchase_candidates
    )


def attribution_bias_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Audit the purchase attribution rule for paid or organic bias against first-touch and last-touch attribution."""
    models = Models.open(spark, data_dir, settings)
    return credit.compare_attribution_rules(
        models.touches_with_repeats, models.first_purchases, settings.attribution_days
    )


def lookback_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how sensitive first-purchase attribution is to the length of the lookback window."""
    models = Models.open(spark, data_dir, settings)
    return credit.compute_lookback_sensitivity(
        models.touches_with_repeats, models.first_purchases, settings.attribution_days
    )


def markov_source_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute first purchases to sources by Markov removal effect, as a cross-check on rule-based attribution."""
    models = Models.open(spark, data_dir, settings)
    hot_key_filter = models.feeds.hot_customers("raw_events")
    return credit.compute_removal_effects(
        models.touches_with_repeats, models.first_purchases, hot_key_filter
    )
