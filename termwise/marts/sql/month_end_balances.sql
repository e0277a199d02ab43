-- Each paying customer's balance, 0 included, at the close of every month from their first positive one.
WITH positive AS (
    SELECT customer_id, date_trunc('month', date)::DATE AS month, mrr
    FROM $subscriptions_eod_status
    WHERE customer_id IS NOT NULL AND is_active AND mrr > 0
      AND date = least(last_day(date), (SELECT as_of FROM settings))
), months AS (
    SELECT customer_id, min(month) AS cohort_month,
           unnest(generate_series(min(month), (SELECT as_of FROM settings), INTERVAL 1 MONTH))::DATE AS month
    FROM positive
    GROUP BY customer_id
)
SELECT months.*, coalesce(mrr, 0) AS balance FROM months LEFT JOIN positive USING (customer_id, month)
