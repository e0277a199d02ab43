-- Kaplan-Meier curves from the first active day to the first churn.
WITH days AS $subscriptions_eod_enriched, payers AS (
    SELECT customer_id, min(date) AS started, max(date) AS last_paid
    FROM days
    WHERE is_active AND customer_id IS NOT NULL
    GROUP BY customer_id
), churns AS (
    SELECT customer_id, min(date) AS churned_on
    FROM payers
    JOIN days USING (customer_id)
    WHERE churn_flag = 1 AND date > started
    GROUP BY customer_id
), tenures AS (
    SELECT coalesce(first_touch_channel_group, 'untracked') AS channel_group,
           (coalesce(churned_on, last_paid) - started)::INTEGER AS tenure_days,
           count(churned_on) AS churned, count(*) - count(churned_on) AS censored
    FROM payers
    LEFT JOIN churns USING (customer_id)
    LEFT JOIN $fact_user_attribution USING (customer_id)
    GROUP BY ALL
), exposed AS (
    SELECT channel_group, tenure_days,
           (sum(churned + censored) OVER (PARTITION BY channel_group ORDER BY tenure_days DESC))::BIGINT AS at_risk,
           churned, censored
    FROM tenures
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY channel_group ORDER BY tenure_days) AS survival FROM exposed
