-- The attribution table from the rows that had been loaded by the end of the as-of day.
WITH raw_events AS (
    SELECT * FROM raw_events WHERE timezone('UTC', event_timestamp)::DATE <= (SELECT as_of FROM settings)
), raw_transactions AS (
    SELECT * FROM raw_transactions WHERE timezone('UTC', transaction_date)::DATE <= (SELECT as_of FROM settings)
)
SELECT * FROM $fact_user_attribution
