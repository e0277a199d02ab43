-- The daily KPIs by month.
WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month, count(*)::INTEGER AS days,
           last(daily_active_subscriptions ORDER BY date) AS closing_active_subscriptions,
           last(ltv_estimate ORDER BY date) AS closing_ltv,
           sum(new_subscriptions)::BIGINT AS new_subscriptions,
           sum(churned_subscriptions)::BIGINT AS churned_subscriptions,
           sum(net_mrr_change) AS net_mrr_change,
           sum(trial_starts)::BIGINT AS trial_starts,
           sum(trial_to_paid_conversions)::BIGINT AS trial_to_paid_conversions,
           coalesce(sum(total_spend), 0) AS total_spend,
           coalesce(sum(new_customers), 0)::BIGINT AS new_customers
    FROM $subscription_metrics_daily
    GROUP BY month
)
SELECT this.*,
       this.trial_to_paid_conversions / nullif(this.trial_starts, 0) AS conversion_rate,
       this.total_spend::DOUBLE / nullif(this.new_customers, 0) AS cac_blended,
       this.closing_active_subscriptions / nullif(previous.closing_active_subscriptions, 0) - 1 AS active_growth
FROM months AS this
LEFT JOIN months AS previous ON previous.month = this.month - INTERVAL 1 MONTH
