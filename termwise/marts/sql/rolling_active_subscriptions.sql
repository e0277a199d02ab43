-- The distinct subscriptions active on each day, and in the 30 days up to it.
WITH days AS $subscriptions_eod_status, counted_on AS (
    SELECT date + age::INTEGER AS date, age, subscription_id
    FROM (SELECT *, unnest(range(30)) AS age FROM days WHERE is_active)
)
SELECT date, count(DISTINCT subscription_id) FILTER (WHERE age = 0) AS active_today,
       count(DISTINCT subscription_id) AS active_30d
FROM (SELECT DISTINCT date FROM days)
LEFT JOIN counted_on USING (date)
GROUP BY date
