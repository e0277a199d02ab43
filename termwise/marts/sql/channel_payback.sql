-- The cost of an activated customer, and the months of MRR that repay it, per channel and month.
WITH costs AS (
    SELECT date_trunc('month', spend_date)::DATE AS month, coalesce(lower(channel), 'unknown') AS channel,
           sum(spend_usd) AS spend_usd
    FROM (SELECT DISTINCT * FROM raw_channel_spend WHERE spend_date IS NOT NULL)
    GROUP BY ALL
), activations AS (
    SELECT DISTINCT ON (customer_id) *
    FROM raw_subscription_events
    WHERE event_type = 'activation'
    ORDER BY event_timestamp, event_id
), gains AS (
    SELECT date_trunc('month', signup_date)::DATE AS month, coalesce(lower(acquisition_channel), 'unknown') AS channel,
           count(*) AS signups, count(event_id) AS activated, sum(mrr_after_event_usd) AS first_mrr
    FROM $listed_customers
    LEFT JOIN activations USING (customer_id)
    WHERE signup_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, spend_usd / nullif(activated, 0) AS cac, spend_usd / nullif(first_mrr, 0) AS payback_months
FROM (
    SELECT month, channel, coalesce(COLUMNS(['spend_usd', 'signups', 'activated', 'first_mrr']), 0)::BIGINT
    FROM costs
    FULL JOIN gains USING (month, channel)
)
