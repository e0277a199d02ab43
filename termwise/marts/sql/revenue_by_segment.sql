-- Monthly revenue by country and acquisition channel, with subtotals.
WITH bought AS (
    SELECT customer_id, amount, date_trunc('month', transaction_date)::DATE AS month,
           coalesce(upper(country), 'unknown') AS country, coalesce(lower(acquisition_channel), 'unknown') AS channel
    FROM $stage_transactions
    LEFT JOIN $listed_customers USING (customer_id)
    WHERE transaction_date IS NOT NULL
)
SELECT CASE grouping(month, country, channel)
            WHEN 0 THEN 'channel' WHEN 1 THEN 'country' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, country, channel, count(*) AS purchases, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(amount), 0) AS revenue
FROM bought
GROUP BY ROLLUP (month, country, channel)
HAVING count(*) > 0
