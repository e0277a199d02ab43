-- The best touch within the look-back of every purchase.
WITH bought AS (
    SELECT *, transaction_timestamp - to_hours((SELECT 24 * attribution_days FROM settings)) AS window_start,
           row_number() OVER (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id NULLS FIRST)
               AS purchase_number
    FROM $stage_transactions
    WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
)
SELECT transaction_id, bought.customer_id, transaction_timestamp AS purchase_ts, amount, purchase_number,
       count(event_timestamp) OVER (PARTITION BY transaction_id) AS touches, event_timestamp AS touch_ts,
       utm_source, utm_medium, utm_campaign, is_paid, if(is_paid, 'paid', 'organic') AS channel_group
FROM bought
LEFT JOIN $touch_log AS touch
       ON touch.customer_id = bought.customer_id AND event_timestamp BETWEEN window_start AND transaction_timestamp
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY event_date = transaction_date DESC, is_paid DESC, event_timestamp DESC, utm_campaign DESC NULLS LAST,
             event_name DESC NULLS LAST, utm_source DESC NULLS LAST, utm_medium DESC NULLS LAST
) = 1
