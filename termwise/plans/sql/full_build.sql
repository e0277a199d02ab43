-- The size and the check results of each of the eight models.
WITH models (model_name, layer, materialization, row_count) AS (
    SELECT 'stage_subscriptions', 'staging', 'view', count(*) FROM $stage_subscriptions
    UNION ALL SELECT 'stage_transactions', 'staging', 'view', count(*) FROM $stage_transactions
    UNION ALL SELECT 'stage_marketing_spend', 'staging', 'view', count(*) FROM $stage_marketing_spend
    UNION ALL SELECT 'stage_events', 'staging', 'view', count(*) FROM $stage_events
    UNION ALL SELECT 'subscriptions_eod_status', 'intermediate', 'incremental', count(*) FROM $subscriptions_eod_status
    UNION ALL SELECT 'subscriptions_eod_enriched', 'intermediate', 'table', count(*) FROM $subscriptions_eod_enriched
    UNION ALL SELECT 'fact_user_attribution', 'marts', 'table', count(*) FROM $fact_user_attribution
    UNION ALL SELECT 'subscription_metrics_daily', 'marts', 'table', count(*) FROM $subscription_metrics_daily
)
SELECT models.*, count(*) AS checks_run, count(*) FILTER (WHERE status = 'fail') AS checks_failed,
       sum(failures)::BIGINT AS failures
FROM models
JOIN (SELECT * FROM $staging_checks UNION ALL SELECT * FROM $model_checks) USING (model_name)
GROUP BY ALL
