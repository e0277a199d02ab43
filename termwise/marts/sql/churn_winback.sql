-- Each month's cancellations by paying customers, and how soon those customers paid again.
WITH days AS (
    SELECT * FROM $subscriptions_eod_enriched WHERE customer_id IS NOT NULL
), churns AS (
    SELECT churn.date, churn.prev_mrr AS lost_mrr, back.date - churn.date AS days_away, back.mrr
    FROM (SELECT * FROM days WHERE churn_flag = 1 AND prev_status <> 'trialing') AS churn
    ASOF LEFT JOIN (SELECT * FROM days WHERE is_active) AS back
                ON back.customer_id = churn.customer_id AND churn.date < back.date
)
SELECT date_trunc('month', date)::DATE AS month, count(*) AS churns,
       count(*) FILTER (WHERE days_away <= 30) AS back_in_30d,
       count(*) FILTER (WHERE days_away <= 90) AS back_in_90d, count(days_away) AS back_so_far,
       coalesce(sum(lost_mrr), 0) AS lost_mrr, coalesce(sum(mrr), 0) AS regained_mrr,
       count(days_away) / count(*) AS winback_rate
FROM churns
GROUP BY month
