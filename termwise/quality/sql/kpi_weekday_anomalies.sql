-- The daily subscription figures against their weekday baselines.
WITH enriched_days AS $subscriptions_eod_enriched, figures AS (
    SELECT date,
           unnest(['daily_active_subscriptions', 'net_mrr_change', 'churned_subscriptions']) AS metric,
           unnest([daily_active_subscriptions, net_mrr_change, churned_subscriptions]) AS value
    FROM $subscription_activity
)
SELECT * FROM $against_weekdays
