-- The newest raw row of each subscription.
SELECT DISTINCT ON (subscription_id) *
FROM raw_subscriptions
WHERE subscription_id IS NOT NULL
ORDER BY updated_at DESC NULLS LAST, current_term_start DESC NULLS LAST, status DESC NULLS LAST, mrr DESC NULLS LAST,
         current_term_end DESC NULLS LAST, plan_id DESC NULLS LAST, customer_id DESC NULLS LAST
