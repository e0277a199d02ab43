-- The customer base on each day of the as-of month.
SELECT date, plan_id, status, count(*) AS customers, sum(mrr) AS total_mrr
FROM $subscriptions_eod_status
WHERE date >= (SELECT date_trunc('month', as_of) FROM settings)
GROUP BY ALL
