-- How long after the start of their term versions arrive, and the days that a merge then no longer reaches.
WITH lags AS (
    SELECT *, updated_date - current_term_start_date AS lag_days,
           (SELECT merge_lookback_days FROM settings) AS lookback,
           generate_series(
               current_term_start_date, least(current_term_end_date, (SELECT as_of FROM settings)), INTERVAL 1 DAY
           ) AS covered
    FROM $stage_subscriptions
    WHERE updated_date IS NOT NULL AND current_term_start_date IS NOT NULL
)
SELECT date_trunc('month', updated_date)::DATE AS month, status, count(*) AS versions,
       median(lag_days) AS median_lag_days, max(lag_days)::INTEGER AS max_lag_days,
       count(*) FILTER (WHERE lag_days > lookback) AS beyond_lookback,
       sum(len([day FOR day IN covered IF day < updated_date - lookback]))::BIGINT AS missed_days
FROM lags
GROUP BY ALL
