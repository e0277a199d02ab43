-- The activity of `enriched_days` with `acquisition_cost` and the rolling figures.
SELECT *,
       (sum(net_mrr_change) OVER recent)::DOUBLE / nullif(avg(daily_active_subscriptions) OVER recent, 0) AS arpu_30d,
       sum(churned_subscriptions) OVER recent / nullif(avg(daily_active_subscriptions) OVER recent, 0)
           AS churn_rate_30d,
       arpu_30d / nullif(churn_rate_30d, 0) AS ltv_estimate
FROM $subscription_activity
LEFT JOIN acquisition_cost USING (date)
WINDOW recent AS (ORDER BY date ROWS (SELECT ltv_window_days - 1 FROM settings) PRECEDING)
