-- Customer-days with a failed payment, by whether a purchase followed within 14 days.
WITH payments AS (
    SELECT * FROM $stage_payments WHERE customer_id IS NOT NULL AND transaction_date <= (SELECT as_of FROM settings)
), failures AS (
    SELECT customer_id, transaction_date AS date, coalesce(sum(amount), 0) AS amount
    FROM payments
    WHERE type = 'failed'
    GROUP BY ALL
), followed AS (
    SELECT *, date + 14 <= (SELECT as_of FROM settings) AS is_due,
           (SELECT min(transaction_date) FROM payments
            WHERE type = 'purchase' AND customer_id = failures.customer_id
              AND transaction_date BETWEEN date AND date + 14) - date AS delay
    FROM failures
)
SELECT date_trunc('month', date)::DATE AS month, count(*) AS cases, count(delay) AS recovered,
       count(*) FILTER (WHERE delay IS NULL AND NOT is_due) AS pending,
       count(*) FILTER (WHERE delay IS NULL AND is_due) AS lost,
       sum(amount) AS failed_amount, sum(if(delay IS NULL AND is_due, amount, 0)) AS lost_amount,
       avg(delay) AS mean_days_to_recover
FROM followed
GROUP BY month
