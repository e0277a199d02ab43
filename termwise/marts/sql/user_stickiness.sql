-- The distinct users of each day, and of the 7 and 30 days up to it.
WITH counted_on AS (
    SELECT user_id, age, event_date + age::INTEGER AS date
    FROM (SELECT DISTINCT user_id, event_date, unnest(range(30)) AS age FROM $stage_events WHERE user_id IS NOT NULL)
)
SELECT date, count(DISTINCT user_id) FILTER (WHERE age < 1) AS daily_users,
       count(DISTINCT user_id) FILTER (WHERE age < 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users,
       daily_users / monthly_users AS stickiness
FROM counted_on
WHERE date <= (SELECT as_of FROM settings)
GROUP BY date
