-- Each `value` of `figures` against the same `metric` on the same weekday of the eight weeks before.
WITH compared AS (
    SELECT today.date, today.metric, today.value::DOUBLE AS value, count(earlier.date)::INTEGER AS baseline_days,
           if(baseline_days >= 4, avg(earlier.value), NULL) AS baseline_mean,
           if(baseline_days >= 4, stddev_samp(earlier.value), NULL) AS baseline_stddev
    FROM figures AS today
    LEFT JOIN figures AS earlier
           ON earlier.metric = today.metric AND today.date - earlier.date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY today.date, today.metric, today.value
)
SELECT *,
       CASE WHEN baseline_days < 4 THEN 'no_baseline'
            WHEN round(abs(value - baseline_mean) - 3 * baseline_stddev, 10) <= 0 THEN 'normal'
            WHEN value < baseline_mean THEN 'drop'
            ELSE 'spike' END AS finding
FROM compared
