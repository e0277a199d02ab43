-- The rows of `customer_days`, each with the customer's preceding row and its spell of unchanged status.
SELECT *, count(*) FILTER (WHERE status <> previous.status) OVER (PARTITION BY customer_id ORDER BY date) AS spell
FROM (
    SELECT *, lag(struct_pack(date, status, mrr)) OVER (PARTITION BY customer_id ORDER BY date) AS previous
    FROM customer_days
)
