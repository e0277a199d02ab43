-- Payments against accrued MRR per customer and month. Dividing whole billionths keeps the rounding exact.
WITH entries AS (
    SELECT customer_id, date, is_active, mrr, prev_mrr FROM $subscriptions_eod_enriched
    UNION ALL BY NAME
    SELECT customer_id, transaction_date AS date, type, amount FROM $stage_transactions
), monthly AS (
    SELECT customer_id, date_trunc('month', date)::DATE AS month, count(type) AS purchases,
           coalesce(sum(amount), 0) AS paid_amount, count(*) FILTER (WHERE is_active) AS active_days,
           coalesce(sum(mrr) FILTER (WHERE is_active), 0) AS mrr_days,
           coalesce(sum(mrr), 0) - coalesce(sum(prev_mrr), 0) AS mrr_change
    FROM entries
    WHERE customer_id IS NOT NULL AND date <= (SELECT as_of FROM settings)
    GROUP BY ALL
)
SELECT customer_id, month, purchases, paid_amount, active_days,
       (((mrr_days * 2000000000)::HUGEINT + sign(mrr_days) * day(last_day(month)))
        // (2 * day(last_day(month))))::DECIMAL(28, 0) * 0.000000001 AS accrued_mrr,
       mrr_change, paid_amount - accrued_mrr AS difference,
       CASE WHEN active_days = 0 THEN 'paid_not_active'
            WHEN purchases = 0 THEN 'active_not_paid'
            ELSE 'both' END AS finding
FROM monthly
WHERE purchases > 0 OR active_days > 0
