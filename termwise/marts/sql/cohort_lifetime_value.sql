-- What the customers first touched in each month have paid, month by month.
WITH customers AS (
    SELECT customer_id, date_trunc('month', first_touch_date)::DATE AS cohort_month,
           first_touch_channel_group AS channel_group
    FROM $fact_user_attribution
    WHERE customer_id IS NOT NULL AND first_touch_date <= (SELECT as_of FROM settings)
), months AS (
    SELECT *, unnest(generate_series(cohort_month, (SELECT as_of FROM settings), INTERVAL 1 MONTH))::DATE AS month
    FROM customers
), purchases AS (
    SELECT * FROM $stage_transactions WHERE transaction_date <= (SELECT as_of FROM settings)
)
SELECT cohort_month, channel_group, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT months.customer_id) AS customers, count(DISTINCT purchases.customer_id) AS buyers,
       coalesce(sum(amount), 0) AS revenue, revenue::DOUBLE / count(DISTINCT months.customer_id) AS revenue_per_customer
FROM months
LEFT JOIN purchases ON purchases.customer_id = months.customer_id AND transaction_date <= last_day(month)
GROUP BY cohort_month, channel_group, month
