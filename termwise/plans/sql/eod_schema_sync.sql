-- The same merge for known customers, when the model has gained is_trial and lost updated_at in between.
WITH raw_subscriptions AS (SELECT * FROM raw_subscriptions WHERE customer_id IS NOT NULL),
     stored AS (SELECT * REPLACE (NULL::BOOLEAN AS is_trial) FROM $eod_status_last_month),
     fresh AS $subscriptions_eod_status
SELECT * EXCLUDE (updated_at) FROM $merged_days
