-- The winning version of each customer and day.
SELECT customer_id, date, subscription_id, plan_id, status, mrr,
       status = 'active' OR status = 'non_renewing' AS is_active, status = 'trialing' AS is_trial,
       current_term_start_date, current_term_end_date, updated_at
FROM $covered_days
WHERE pick_rank = 1
