-- The status of each feed at each `checked_at` of `checks`, from the loads up to `visible_until`.
WITH loads (source_name, loaded_at) AS (
    SELECT 'raw_events', event_timestamp FROM raw_events
    UNION SELECT 'raw_subscriptions', updated_at FROM raw_subscriptions
    UNION SELECT 'raw_transactions', transaction_date FROM raw_transactions
    UNION SELECT 'raw_marketing_spend', timezone('UTC', date::TIMESTAMP) FROM raw_marketing_spend
), due AS (
    SELECT *,
           unnest(['raw_events', 'raw_subscriptions', 'raw_transactions', 'raw_marketing_spend']) AS source_name,
           unnest([36, 12, 24, 36]) AS warn_hours,
           unnest([72, 24, 48, 72]) AS error_hours
    FROM checks
)
SELECT due.source_name, checked_at, loaded_at AS max_loaded_at,
       (epoch_us(checked_at) - epoch_us(loaded_at)) / 3600e6 AS age_hours,
       CASE WHEN loaded_at IS NULL OR age_hours > error_hours THEN 'error'
            WHEN age_hours > warn_hours THEN 'warn'
            ELSE 'pass' END AS status
FROM due
ASOF LEFT JOIN loads ON loads.source_name = due.source_name AND visible_until >= loaded_at
