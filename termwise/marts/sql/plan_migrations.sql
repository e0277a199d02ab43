-- Monthly moves of active customers between plans.
WITH days AS (
    SELECT *, lag(plan_id) OVER in_order AS from_plan, lag(is_active) OVER in_order AS was_active
    FROM $subscriptions_eod_enriched
    WHERE customer_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY date)
)
SELECT date_trunc('month', date)::DATE AS month, from_plan, plan_id AS to_plan,
       count(*) AS moves, count(DISTINCT customer_id) AS customers,
       sum(upgrade_flag)::BIGINT AS upgrades, sum(downgrade_flag)::BIGINT AS downgrades,
       coalesce(sum(mrr), 0) - coalesce(sum(prev_mrr), 0) AS mrr_change
FROM days
WHERE is_active AND was_active AND plan_id <> from_plan
GROUP BY ALL
