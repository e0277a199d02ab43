-- The end-of-day table with its lifecycle flags.
WITH customer_days AS $subscriptions_eod_status
SELECT * FROM $lifecycle_flags
