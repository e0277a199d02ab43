-- The earliest entry of each customer in the hand-kept list.
SELECT DISTINCT ON (customer_id) *
FROM raw_customers
WHERE customer_id IS NOT NULL
ORDER BY signup_date NULLS LAST, country NULLS LAST, acquisition_channel NULLS LAST
