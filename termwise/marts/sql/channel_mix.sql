-- The monthly share of each source and medium among first, trial and purchase touches.
WITH known AS (
    SELECT * FROM $fact_user_attribution WHERE customer_id IS NOT NULL
), touches (stage, instant, source, medium, is_paid) AS (
    SELECT 'first', first_touch_ts, first_touch_source, first_touch_medium, first_touch_is_paid FROM known
    UNION ALL SELECT 'trial', trial_start_ts, trial_source, trial_medium, trial_is_paid FROM known
    UNION ALL SELECT 'purchase', purchase_ts, purchase_source, purchase_medium, purchase_is_paid FROM known
), counted AS (
    SELECT stage, date_trunc('month', timezone((SELECT timezone FROM settings), instant))::DATE AS month,
           source, medium,
           count(*) AS customers, count(*) FILTER (WHERE is_paid) AS paid_customers
    FROM touches
    WHERE instant IS NOT NULL
    GROUP BY stage, month, source, medium
)
SELECT *, customers / sum(customers) OVER (PARTITION BY stage, month) AS share FROM counted
