-- The staged rows by the first reason for which they would be set aside.
WITH reasons (model_name, reason) AS (
    SELECT 'stage_subscriptions',
           CASE WHEN customer_id IS NULL THEN 'null_customer_id'
                WHEN status IS NULL THEN 'null_status'
                WHEN status NOT IN ('trialing', 'active', 'cancelled', 'non_renewing') THEN 'unaccepted_status'
                WHEN updated_at IS NULL THEN 'null_updated_at' END
    FROM $stage_subscriptions
    UNION ALL
    SELECT 'stage_transactions',
           CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
                WHEN customer_id IS NULL THEN 'null_customer_id' END
    FROM $stage_transactions
    UNION ALL
    SELECT 'stage_marketing_spend',
           CASE WHEN spend_date IS NULL THEN 'null_spend_date'
                WHEN campaign IS NULL THEN 'null_campaign'
                WHEN cost IS NULL THEN 'null_cost' END
    FROM $stage_marketing_spend
    UNION ALL
    SELECT 'stage_events',
           CASE WHEN user_id IS NULL THEN 'null_user_id'
                WHEN event_name IS NULL THEN 'null_event_name'
                WHEN event_name NOT IN ('signup', 'start_trial', 'purchase') THEN 'unaccepted_event_name' END
    FROM $stage_events
)
SELECT model_name, coalesce(reason, 'cleared') AS reason, count(*) AS records FROM reasons GROUP BY ALL
