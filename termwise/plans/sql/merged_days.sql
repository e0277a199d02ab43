-- The days of `fresh` within the look-back, merged into `stored`. A null customer matches nothing.
WITH recomputed AS (
    SELECT *
    FROM fresh
    WHERE (date < (SELECT max(date) FROM stored) - (SELECT merge_lookback_days FROM settings)) IS NOT TRUE
)
SELECT * FROM stored ANTI JOIN recomputed USING (customer_id, date)
UNION ALL BY NAME
SELECT * FROM recomputed
