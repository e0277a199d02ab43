-- The daily KPI table with days that follow the clock of New York.
WITH settings AS (SELECT * REPLACE ('America/New_York' AS timezone) FROM settings)
SELECT * FROM $subscription_metrics_daily
