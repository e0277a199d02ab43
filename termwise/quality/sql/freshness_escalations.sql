-- What a check every six hours would have found and done.
WITH checks AS (
    SELECT timezone('UTC', tick) AS checked_at, checked_at AS visible_until
    FROM (
        SELECT unnest(generate_series(TIMESTAMP '2024-01-02', as_of + INTERVAL 36 HOUR, INTERVAL 6 HOUR)) AS tick
        FROM settings
    )
), judged AS (
    SELECT *, count(*) FILTER (WHERE status = 'pass') OVER (PARTITION BY source_name ORDER BY checked_at) AS passes
    FROM $freshness_at_checks
)
SELECT source_name, checked_at, max_loaded_at, status,
       (count(*) FILTER (WHERE status <> 'pass') OVER (PARTITION BY source_name, passes ORDER BY checked_at))::INTEGER
           AS breach_streak,
       CASE WHEN status = 'error' THEN 'alert'
            WHEN status = 'warn' AND breach_streak >= 2 THEN 'escalate'
            ELSE 'none' END AS action
FROM judged
