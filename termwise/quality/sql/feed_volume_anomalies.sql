-- The rows that each feed loaded on every UTC day since its first, against their weekday baselines.
WITH loads (date, metric) AS (
    SELECT timezone('UTC', event_timestamp)::DATE, 'raw_events' FROM raw_events
    UNION ALL SELECT timezone('UTC', updated_at)::DATE, 'raw_subscriptions' FROM raw_subscriptions
    UNION ALL SELECT timezone('UTC', transaction_date)::DATE, 'raw_transactions' FROM raw_transactions
    UNION ALL SELECT date, 'raw_marketing_spend' FROM raw_marketing_spend
), calendar AS (
    SELECT metric, unnest(generate_series(min(date), (SELECT as_of FROM settings), INTERVAL 1 DAY))::DATE AS date
    FROM loads
    GROUP BY metric
), figures AS (
    SELECT date, metric, count(loads.date) AS value
    FROM calendar
    LEFT JOIN loads USING (date, metric)
    GROUP BY ALL
)
SELECT * RENAME (metric AS source_name, value AS loaded_rows) FROM $against_weekdays
