-- The failures of each declared check of the staging models. A column is named "<check>:<columns>".
WITH subscriptions AS (
    SELECT count(*) - count(subscription_id) AS "not_null:subscription_id",
           count(*) - count(customer_id) AS "not_null:customer_id",
           count(*) - count(status) AS "not_null:status",
           count(*) - count(updated_at) AS "not_null:updated_at",
           count(DISTINCT status) FILTER (
               WHERE status NOT IN ('trialing', 'active', 'cancelled', 'non_renewing')
           ) AS "accepted_values:status"
    FROM $stage_subscriptions
), purchases AS (
    SELECT count(*) - count(transaction_id) AS "not_null:transaction_id",
           count(*) - count(customer_id) AS "not_null:customer_id",
           count(transaction_id) FILTER (WHERE occurrence = 2) AS "unique:transaction_id",
           count(DISTINCT type) FILTER (WHERE type <> 'purchase') AS "accepted_values:type"
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS occurrence FROM $stage_transactions)
), spend AS (
    SELECT count(*) - count(spend_date) AS "not_null:spend_date",
           count(*) - count(campaign) AS "not_null:campaign",
           count(*) - count(cost) AS "not_null:cost",
           count(*) FILTER (WHERE occurrence = 2) AS "unique_combination:spend_date,campaign"
    FROM (SELECT *, row_number() OVER (PARTITION BY spend_date, campaign) AS occurrence FROM $stage_marketing_spend)
), product_events AS (
    SELECT count(*) - count(user_id) AS "not_null:user_id",
           count(*) - count(event_name) AS "not_null:event_name",
           count(DISTINCT event_name) FILTER (
               WHERE event_name NOT IN ('signup', 'start_trial', 'purchase')
           ) AS "accepted_values:event_name"
    FROM $stage_events
), counted AS (
    SELECT 'stage_subscriptions' AS model_name, * FROM subscriptions
    UNION ALL BY NAME SELECT 'stage_transactions' AS model_name, * FROM purchases
    UNION ALL BY NAME SELECT 'stage_marketing_spend' AS model_name, * FROM spend
    UNION ALL BY NAME SELECT 'stage_events' AS model_name, * FROM product_events
)
SELECT * FROM $check_results
