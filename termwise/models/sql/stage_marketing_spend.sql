-- The highest figures reported for each day and campaign.
SELECT DISTINCT ON (date, campaign) date AS spend_date, campaign, cost, clicks, impressions
FROM raw_marketing_spend
ORDER BY cost DESC NULLS LAST, clicks DESC NULLS LAST, impressions DESC NULLS LAST
