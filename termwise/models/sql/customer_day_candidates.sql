-- All versions of each customer-day that has several.
SELECT customer_id, date, pick_rank, count(*) OVER (PARTITION BY customer_id, date) AS candidates, status_priority,
       subscription_id, plan_id, status, mrr, current_term_start_date, current_term_end_date, updated_at
FROM $covered_days
QUALIFY candidates > 1
