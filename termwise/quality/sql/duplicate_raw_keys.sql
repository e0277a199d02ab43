-- Keys that the payment and spend feeds repeat, with their number of different rows.
SELECT 'raw_transactions' AS source_name, transaction_id, NULL::DATE AS spend_date, NULL::VARCHAR AS campaign,
       count(*) AS records, count(DISTINCT payment) AS variants
FROM raw_transactions AS payment
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
UNION ALL
SELECT 'raw_marketing_spend', NULL, date, campaign, count(*), count(DISTINCT spend)
FROM raw_marketing_spend AS spend
GROUP BY date, campaign
HAVING count(*) > 1
