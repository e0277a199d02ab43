-- For each week's signups, week by week: who was active, and who had started a trial.
WITH visits AS (
    SELECT user_id, event_name, date_trunc('week', event_date)::DATE AS week
    FROM $stage_events
    WHERE user_id IS NOT NULL AND event_date <= (SELECT as_of FROM settings)
), users AS (
    SELECT user_id, min(week) FILTER (WHERE event_name = 'signup') AS cohort_week,
           min(week) FILTER (WHERE event_name = 'start_trial') AS trial_week, list(DISTINCT week) AS active_weeks
    FROM visits
    GROUP BY user_id
), user_weeks AS (
    SELECT *, unnest(generate_series(cohort_week, (SELECT as_of FROM settings), INTERVAL 7 DAY))::DATE AS week
    FROM users
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS cohort_users,
       count(*) FILTER (WHERE week IN active_weeks) AS active_users,
       count(*) FILTER (WHERE trial_week <= week) AS activated_users,
       active_users / cohort_users AS active_rate, activated_users / cohort_users AS activation_rate
FROM user_weeks
GROUP BY cohort_week, week
