-- The end-of-day table from the rows that had been loaded by the end of the as-of day.
WITH raw_subscriptions AS (
    SELECT * FROM raw_subscriptions WHERE timezone('UTC', updated_at)::DATE <= (SELECT as_of FROM settings)
)
SELECT * FROM $subscriptions_eod_status
