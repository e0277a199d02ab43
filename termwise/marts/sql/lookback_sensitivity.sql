-- Buyers by the channel of their purchase touch, under look-backs of several lengths.
WITH touches AS $touch_log, lengths AS (
    SELECT unnest([1, 7, 30, 60, 90]) AS lookback_days
), trials AS (
    SELECT *, unnest((SELECT list_distinct([1, 7, 30, 60, 90, attribution_days]) FROM settings)) AS lookback_days
    FROM $first_purchases
), results AS (
    SELECT lookback_days, trials.customer_id,
           first(is_paid ORDER BY event_date = purchase_date DESC, is_paid DESC) AS is_paid
    FROM trials
    LEFT JOIN touches
           ON touches.customer_id = trials.customer_id
          AND event_timestamp BETWEEN purchase_ts - to_hours(24 * lookback_days) AND purchase_ts
    GROUP BY ALL
), usual AS (
    SELECT customer_id, is_paid AS usually_paid
    FROM results
    WHERE lookback_days = (SELECT attribution_days FROM settings)
)
SELECT lookback_days, count(customer_id) AS buyers,
       count(*) FILTER (WHERE is_paid) AS paid_buyers, count(*) FILTER (WHERE NOT is_paid) AS organic_buyers,
       count(customer_id) - count(is_paid) AS unattributed_buyers,
       count(*) FILTER (WHERE is_paid IS DISTINCT FROM usually_paid) AS changed_buyers
FROM lengths
LEFT JOIN results USING (lookback_days)
LEFT JOIN usual USING (customer_id)
GROUP BY lookback_days
