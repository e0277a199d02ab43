-- Customer-days with several paying subscriptions, against the one state that is reported.
WITH days AS $covered_days, held AS (
    SELECT customer_id, date, count(*) AS active_subscriptions, coalesce(sum(mrr), 0) AS total_mrr
    FROM (SELECT DISTINCT ON (customer_id, subscription_id, date) * FROM days ORDER BY pick_rank)
    WHERE status IN ('active', 'non_renewing')
    GROUP BY customer_id, date
)
SELECT held.*, subscription_id AS reported_subscription_id, coalesce(mrr, 0) AS reported_mrr,
       total_mrr - reported_mrr AS hidden_mrr
FROM held
JOIN days USING (customer_id, date)
WHERE active_subscriptions > 1 AND pick_rank = 1
