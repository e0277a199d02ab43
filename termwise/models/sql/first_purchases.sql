-- When each known customer first bought.
SELECT customer_id, min(transaction_timestamp) AS purchase_ts, min(transaction_date) AS purchase_date
FROM $stage_transactions
WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
GROUP BY customer_id
