-- How far a build gets when a failed check holds back everything downstream. Staging its own output
-- changes nothing, so the cleared rows can stand in for the raw feeds.
WITH attempts AS (
    SELECT 'as_delivered' AS attempt, * FROM $full_build
    UNION ALL (
        WITH raw_subscriptions AS (
            SELECT *
            FROM $stage_subscriptions
            WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
              AND status IN ('trialing', 'active', 'cancelled', 'non_renewing')
        ), raw_transactions AS (
            SELECT * REPLACE (transaction_timestamp AS transaction_date)
            FROM $stage_transactions
            WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
        ), raw_marketing_spend AS (
            SELECT *, spend_date AS date
            FROM $stage_marketing_spend
            WHERE spend_date IS NOT NULL AND campaign IS NOT NULL AND cost IS NOT NULL
        ), raw_events AS (
            SELECT *
            FROM $stage_events
            WHERE user_id IS NOT NULL AND event_name IN ('signup', 'start_trial', 'purchase')
        )
        SELECT 'after_quarantine', * FROM $full_build
    )
), lineage (model_name, upstream) AS (
    VALUES ('subscriptions_eod_status', ['stage_subscriptions']),
           ('subscriptions_eod_enriched', ['stage_subscriptions', 'subscriptions_eod_status']),
           ('fact_user_attribution', ['stage_events', 'stage_transactions']),
           ('subscription_metrics_daily', ['stage_subscriptions', 'stage_events', 'stage_transactions',
                                           'stage_marketing_spend', 'subscriptions_eod_status',
                                           'subscriptions_eod_enriched', 'fact_user_attribution'])
), gated AS (
    SELECT *,
           list_has_any(upstream, list(model_name) FILTER (WHERE checks_failed > 0) OVER (PARTITION BY attempt)) AS held
    FROM attempts
    LEFT JOIN lineage USING (model_name)
)
SELECT attempt, model_name,
       CASE WHEN held THEN 'skipped' WHEN checks_failed > 0 THEN 'failed' ELSE 'passed' END AS outcome,
       if(held, NULL, row_count) AS row_count, if(held, NULL, checks_failed) AS checks_failed
FROM gated
