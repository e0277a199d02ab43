-- Customers who cancelled a trial without paying and started another within 60 days of its start.
WITH days AS (
    SELECT * FROM $subscriptions_eod_enriched WHERE customer_id IS NOT NULL
), starts AS (
    SELECT customer_id, date AS started, lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS started_before
    FROM days
    WHERE is_trial AND prev_status IS DISTINCT FROM status
), judged AS (
    SELECT customer_id, started, bool_or(is_active) IS TRUE AS ever_active,
           started - started_before <= 60
           AND count(*) FILTER (WHERE churn_flag = 1 AND date > started_before AND date < started) > 0
           AND count(*) FILTER (WHERE is_active AND date > started_before AND date < started) = 0 AS is_loop
    FROM starts
    JOIN days USING (customer_id)
    GROUP BY customer_id, started, started_before
)
SELECT customer_id, count(*) AS trial_starts, count(*) FILTER (WHERE is_loop) AS loops,
       min(started) FILTER (WHERE is_loop) AS first_loop_date, max(started) FILTER (WHERE is_loop) AS last_loop_date,
       ever_active
FROM judged
GROUP BY customer_id, ever_active
HAVING loops > 0
