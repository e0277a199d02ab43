-- What became of the trials of each week.
WITH days AS (
    SELECT * FROM $subscriptions_eod_enriched WHERE customer_id IS NOT NULL
), trials AS (
    SELECT trial.date, outcome.date - trial.date AS duration,
           CASE WHEN outcome.status = 'active' THEN 'converted'
                WHEN outcome.date IS NULL THEN 'open'
                ELSE 'lost' END AS result
    FROM (SELECT * FROM days WHERE is_trial AND prev_status IS DISTINCT FROM status) AS trial
    ASOF LEFT JOIN (SELECT * FROM days WHERE is_trial IS NOT TRUE) AS outcome
                ON outcome.customer_id = trial.customer_id AND trial.date < outcome.date
)
SELECT date_trunc('week', date)::DATE AS trial_week, count(*) AS trials,
       count(*) FILTER (WHERE result = 'converted') AS converted,
       count(*) FILTER (WHERE result = 'lost') AS lost,
       count(*) FILTER (WHERE result = 'open') AS still_open,
       converted / count(*) AS conversion_rate,
       avg(duration) FILTER (WHERE result = 'converted') AS mean_days_to_convert
FROM trials
GROUP BY trial_week
