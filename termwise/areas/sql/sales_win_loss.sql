-- Closed deals by month, segment and owner, with subtotals.
WITH last_spells AS (
    SELECT *, timezone('UTC', entered_at)::DATE AS closed_on, min(closed_on) OVER (PARTITION BY opportunity_id) AS opened_on
    FROM $sales_stage_history
    QUALIFY left_at IS NULL
), closed AS (
    SELECT date_trunc('month', closed_on)::DATE AS month, coalesce(upper(country), 'unknown') AS country,
           coalesce(lower(acquisition_channel), 'unknown') AS channel, coalesce(owner, 'unassigned') AS owner,
           stage = 'won' AS won, amount, closed_on - opened_on AS days
    FROM last_spells
    LEFT JOIN $listed_customers USING (customer_id)
    WHERE stage IN ('won', 'lost')
)
SELECT CASE grouping(country, owner) WHEN 0 THEN 'detail' WHEN 1 THEN 'segment' WHEN 2 THEN 'owner' ELSE 'month' END AS level,
       month, country, channel, owner,
       count(*) FILTER (WHERE won) AS won_deals, count(*) FILTER (WHERE NOT won) AS lost_deals,
       coalesce(sum(amount) FILTER (WHERE won), 0) AS won_amount,
       coalesce(sum(amount) FILTER (WHERE NOT won), 0) AS lost_amount,
       won_deals / count(*) AS win_rate, avg(days) FILTER (WHERE won) AS mean_days_to_win
FROM closed
GROUP BY GROUPING SETS ((month, country, channel, owner), (month, country, channel), (month, owner), (month))
