-- Each first purchase shared among the touches of its look-back: evenly, and by a half-life of seven days.
WITH weighted AS (
    SELECT *, pow(0.5, (epoch_us(purchase_ts) - epoch_us(event_timestamp)) / (7 * 86400e6)) AS weight
    FROM $purchase_touch_candidates
), shares AS (
    SELECT *, 1 / count(*) OVER buyer AS even_share, weight / sum(weight) OVER buyer AS decayed_share
    FROM weighted
    WINDOW buyer AS (PARTITION BY customer_id)
)
SELECT utm_source, utm_medium, count(*) AS touches, count(DISTINCT customer_id) AS buyers_touched,
       sum(even_share) AS linear_credit, sum(decayed_share) AS time_decay_credit
FROM shares
GROUP BY utm_source, utm_medium
