-- Paying accounts that gave notice, or in the last 30 days downgraded or were not seen.
WITH downgrades AS (
    SELECT customer_id
    FROM $subscriptions_eod_enriched
    WHERE customer_id IS NOT NULL AND downgrade_flag = 1 AND date > (SELECT as_of - 30 FROM settings)
), seen AS (
    SELECT user_id AS customer_id, max(event_date) AS last_event_date
    FROM $stage_events
    WHERE event_date <= (SELECT as_of FROM settings)
    GROUP BY user_id
), signs AS (
    SELECT customer_id, subscription_id, mrr, current_term_end_date, last_event_date, gave_notice,
           customer_id IN (SELECT customer_id FROM downgrades) AS downgraded,
           last_event_date IS NULL OR last_event_date <= (SELECT as_of - 30 FROM settings) AS inactive
    FROM $paying_accounts
    LEFT JOIN seen USING (customer_id)
)
SELECT *, gave_notice::INTEGER + downgraded::INTEGER + inactive::INTEGER AS risk_score FROM signs WHERE risk_score > 0
