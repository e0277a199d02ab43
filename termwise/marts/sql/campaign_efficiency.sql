-- Each campaign's cost against the customers that it touched first.
WITH costs AS (
    SELECT lower(campaign) AS campaign, sum(cost) AS spend, sum(clicks) AS clicks, sum(impressions) AS impressions
    FROM $stage_marketing_spend
    GROUP BY ALL
), gains AS (
    SELECT first_touch_campaign AS campaign, count(DISTINCT customer_id) AS new_customers,
           count(DISTINCT customer_id) FILTER (WHERE trial_start_ts IS NOT NULL) AS trials,
           count(DISTINCT customer_id) FILTER (WHERE type = 'purchase') AS buyers, sum(amount) AS revenue
    FROM $fact_user_attribution
    LEFT JOIN $stage_transactions USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), campaigns AS (
    SELECT campaign, coalesce(spend, 0) AS spend,
           coalesce(COLUMNS(['clicks', 'impressions', 'new_customers', 'trials', 'buyers']), 0)::BIGINT,
           coalesce(revenue, 0) AS revenue
    FROM costs
    FULL JOIN gains USING (campaign)
    WHERE campaign <> ''
)
SELECT *, spend::DOUBLE / nullif(new_customers, 0) AS cac, spend::DOUBLE / nullif(buyers, 0) AS cost_per_buyer,
       revenue::DOUBLE / nullif(spend, 0)::DOUBLE AS return_on_spend
FROM campaigns
