-- The failures of each declared check of the stored models. A column is named "<check>:<columns>".
WITH days AS (
    SELECT count(*) - count(customer_id) AS "not_null:customer_id",
           count(*) - count(date) AS "not_null:date",
           count(*) - count(status) AS "not_null:status",
           count(DISTINCT status) FILTER (
               WHERE status NOT IN ('trialing', 'active', 'cancelled', 'non_renewing')
           ) AS "accepted_values:status",
           count(DISTINCT is_active) FILTER (WHERE is_active NOT IN (true, false)) AS "accepted_values:is_active",
           count(DISTINCT is_trial) FILTER (WHERE is_trial NOT IN (true, false)) AS "accepted_values:is_trial",
           count(*) FILTER (WHERE occurrence = 2) AS "unique_combination:customer_id,date",
           count(*) FILTER (WHERE occurrence = 2) AS "no_duplicate_customer_day:customer_id,date",
           count(*) FILTER (WHERE mrr < 0) AS "non_negative:mrr"
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, date) AS occurrence FROM $subscriptions_eod_status)
), enriched AS (
    SELECT count(*) - count(customer_id) AS "not_null:customer_id",
           count(*) - count(date) AS "not_null:date",
           count(DISTINCT new_vs_returning_customer_flag) FILTER (
               WHERE new_vs_returning_customer_flag NOT IN ('new_customer', 'returning_customer', 'existing_customer')
           ) AS "accepted_values:new_vs_returning_customer_flag"
    FROM $subscriptions_eod_enriched
), attribution AS (
    SELECT count(*) - count(customer_id) AS "not_null:customer_id",
           count(customer_id) FILTER (WHERE occurrence = 2) AS "unique:customer_id",
           count(DISTINCT nullif(nullif(COLUMNS('.*_channel_group'), 'paid'), 'organic')) AS "accepted_values:\0"
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id) AS occurrence FROM $fact_user_attribution)
), kpis AS (
    SELECT count(*) - count(date) AS "not_null:date",
           count(*) - count(daily_active_subscriptions) AS "not_null:daily_active_subscriptions",
           count(*) - count(trial_to_paid_conversion_rate) AS "not_null:trial_to_paid_conversion_rate",
           count(date) FILTER (WHERE occurrence = 2) AS "unique:date"
    FROM (SELECT *, row_number() OVER (PARTITION BY date) AS occurrence FROM $subscription_metrics_daily)
), counted AS (
    SELECT 'subscriptions_eod_status' AS model_name, * FROM days
    UNION ALL BY NAME SELECT 'subscriptions_eod_enriched' AS model_name, * FROM enriched
    UNION ALL BY NAME SELECT 'fact_user_attribution' AS model_name, * FROM attribution
    UNION ALL BY NAME SELECT 'subscription_metrics_daily' AS model_name, * FROM kpis
)
SELECT * FROM $check_results
