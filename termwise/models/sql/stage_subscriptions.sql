-- One row per distinct subscription version, with its latest update stamp.
SELECT *,
       timezone((SELECT timezone FROM settings), current_term_start)::DATE AS current_term_start_date,
       timezone((SELECT timezone FROM settings), current_term_end)::DATE AS current_term_end_date,
       timezone((SELECT timezone FROM settings), updated_at)::DATE AS updated_date
FROM (
    SELECT subscription_id, customer_id, plan_id, lower(status) AS status,
           current_term_start, current_term_end, mrr, max(updated_at) AS updated_at
    FROM raw_subscriptions
    WHERE subscription_id IS NOT NULL
    GROUP BY ALL
)
