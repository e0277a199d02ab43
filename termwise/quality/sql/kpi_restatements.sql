-- The daily figures up to last month's close that late subscription rows have since changed.
WITH versions AS (
    (
        WITH customer_days AS $eod_status_last_month, enriched_days AS $lifecycle_flags
        SELECT true AS is_old, * FROM $subscription_activity
    ) UNION ALL (
        WITH settings AS $last_month_settings, enriched_days AS $subscriptions_eod_enriched
        SELECT false, * FROM $subscription_activity
    )
), figures AS (
    SELECT is_old, date, COLUMNS(* EXCLUDE (is_old, date, trial_to_paid_conversion_rate))::DECIMAL(38, 9) FROM versions
)
SELECT date, metric, sum(if(is_old, figure, 0)) AS reported, sum(if(is_old, 0, figure)) AS restated,
       restated - reported AS difference
FROM figures UNPIVOT (figure FOR metric IN (COLUMNS(* EXCLUDE (is_old, date))))
GROUP BY date, metric
HAVING difference <> 0
