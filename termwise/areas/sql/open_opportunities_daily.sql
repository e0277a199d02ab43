-- The deals in each open stage at the end of each day.
WITH changes AS $deal_changes,
calendar AS (
    SELECT unnest(generate_series(min(changed_on), (SELECT as_of FROM settings), INTERVAL 1 DAY))::DATE AS date FROM changes
), states AS (
    SELECT date, opportunity_id, last(stage ORDER BY changed_at) AS now, last(amount ORDER BY changed_at) AS amount,
           date - max(changed_on) AS idle, date - min(changed_on) AS age,
           lag(now) OVER (PARTITION BY opportunity_id ORDER BY date) AS was
    FROM calendar JOIN changes ON changed_on <= date
    GROUP BY date, opportunity_id
)
SELECT date, stage, count(*) FILTER (WHERE now = stage) AS opportunities,
       coalesce(sum(amount) FILTER (WHERE now = stage), 0) AS open_amount,
       count(*) FILTER (WHERE now = stage AND idle > 30) AS stale_opportunities,
       avg(age) FILTER (WHERE now = stage) AS mean_age_days,
       count(*) FILTER (WHERE now = stage AND was IS DISTINCT FROM stage) AS entered,
       count(*) FILTER (WHERE was = stage AND now != stage) AS exited,
       count(*) FILTER (WHERE was = stage AND now = 'won') AS exited_won,
       count(*) FILTER (WHERE was = stage AND now = 'lost') AS exited_lost
FROM states, (VALUES ('prospect'), ('qualified'), ('proposal'), ('negotiation')) AS stages (stage)
GROUP BY date, stage
