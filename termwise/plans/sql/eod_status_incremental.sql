-- Last month's end-of-day table after this month's merge.
WITH stored AS $eod_status_last_month, fresh AS $subscriptions_eod_status
SELECT * FROM $merged_days
