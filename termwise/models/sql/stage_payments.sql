-- The latest statement of each payment record, for every type. Of records without an id, only purchases count as one.
SELECT transaction_id, customer_id, raw.transaction_date AS transaction_timestamp,
       timezone((SELECT timezone FROM settings), raw.transaction_date)::DATE AS transaction_date,
       amount, lower(raw.type) AS type
FROM raw_transactions AS raw
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, lower(raw.type),
                 if(transaction_id IS NULL AND lower(raw.type) IS DISTINCT FROM 'purchase',
                    row(customer_id, raw.transaction_date, amount), NULL)
    ORDER BY raw.transaction_date DESC NULLS LAST, amount DESC NULLS LAST, customer_id DESC NULLS LAST
) = 1
