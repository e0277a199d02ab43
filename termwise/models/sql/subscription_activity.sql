-- The daily counts and MRR change of `enriched_days`.
SELECT date,
       count(DISTINCT subscription_id) FILTER (WHERE is_active) AS daily_active_subscriptions,
       count(DISTINCT subscription_id) FILTER (
           WHERE (is_active OR is_trial) AND new_vs_returning_customer_flag = 'new_customer'
       ) AS new_subscriptions,
       count(DISTINCT subscription_id) FILTER (WHERE churn_flag = 1) AS churned_subscriptions,
       coalesce(sum(mrr), 0) - coalesce(sum(prev_mrr), 0) AS net_mrr_change,
       count(*) FILTER (WHERE is_trial AND prev_status IS DISTINCT FROM status) AS trial_starts,
       count(*) FILTER (WHERE status = 'active' AND prev_status = 'trialing') AS trial_to_paid_conversions,
       trial_to_paid_conversions / nullif(trial_starts, 0) AS trial_to_paid_conversion_rate
FROM enriched_days
GROUP BY date
