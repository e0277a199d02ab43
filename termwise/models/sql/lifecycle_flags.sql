-- The rows of `customer_days` with what changed since each customer's preceding row.
WITH days AS (
    SELECT *,
           previous.status IN ('active', 'non_renewing', 'trialing') AS was_live,
           previous.status = 'cancelled' AND (is_active OR is_trial) AS is_back
    FROM $days_in_sequence
)
SELECT * EXCLUDE (updated_at, previous, spell, was_live, is_back),
       count(DISTINCT current_term_start_date) OVER (
           PARTITION BY customer_id, spell ORDER BY current_term_start_date
       ) AS billing_cycle_number,
       if(was_live AND status = 'cancelled', 1, 0) AS churn_flag,
       if(is_back AND date - previous.date <= (SELECT reactivation_days FROM settings), 1, 0) AS reactivation_flag,
       if(is_active AND mrr > previous.mrr, 1, 0) AS upgrade_flag,
       if(0 < mrr AND mrr < previous.mrr, 1, 0) AS downgrade_flag,
       if(previous IS NULL, 'new_customer', if(is_back, 'returning_customer', 'existing_customer'))
           AS new_vs_returning_customer_flag,
       previous.status AS prev_status,
       previous.mrr AS prev_mrr
FROM days
