-- Unbroken runs of days without spend, overall and within each campaign's life.
WITH spent AS (
    SELECT * FROM $stage_marketing_spend WHERE cost > 0 AND spend_date <= (SELECT as_of FROM settings)
), spending_days (scope, campaign, day) AS (
    SELECT 'all', '', spend_date FROM spent
    UNION SELECT 'campaign', lower(campaign), spend_date FROM spent WHERE campaign IS NOT NULL
), calendar AS (
    SELECT scope, campaign,
           unnest(generate_series(
               min(day), if(scope = 'all', (SELECT as_of FROM settings), max(day)), INTERVAL 1 DAY
           ))::DATE AS day
    FROM spending_days
    GROUP BY scope, campaign
), silent AS (
    SELECT *, day - (row_number() OVER (PARTITION BY scope, campaign ORDER BY day))::INTEGER AS run
    FROM calendar
    ANTI JOIN spending_days USING (scope, campaign, day)
)
SELECT scope, if(scope = 'all', NULL, campaign) AS campaign, min(day) AS first_day, max(day) AS last_day,
       count(*)::INTEGER AS days, max(day) = (SELECT as_of FROM settings) AS is_open
FROM silent
GROUP BY scope, campaign, run
