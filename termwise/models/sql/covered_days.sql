-- Every day that each version covers. The version with pick_rank 1 wins its customer's day.
WITH days AS (
    SELECT *,
           coalesce(list_position(['active', 'trialing', 'non_renewing', 'cancelled'], status), 99) AS status_priority,
           unnest(generate_series(
               current_term_start_date, least(current_term_end_date, (SELECT as_of FROM settings)), INTERVAL 1 DAY
           ))::DATE AS date
    FROM $stage_subscriptions
)
SELECT *,
       row_number() OVER (
           PARTITION BY customer_id, date
           ORDER BY status_priority, mrr DESC NULLS LAST, updated_at DESC NULLS LAST, subscription_id DESC,
                    current_term_start_date DESC, current_term_end_date DESC NULLS LAST,
                    plan_id DESC NULLS LAST, status DESC NULLS LAST
       ) AS pick_rank
FROM days
