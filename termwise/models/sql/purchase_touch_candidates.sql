-- The touches within the look-back before each customer's first purchase.
SELECT touch.*, purchase_ts, (event_date = purchase_date)::INTEGER AS is_same_day
FROM $touch_log AS touch
JOIN $first_purchases USING (customer_id)
WHERE event_timestamp BETWEEN purchase_ts - to_hours((SELECT 24 * attribution_days FROM settings)) AND purchase_ts
