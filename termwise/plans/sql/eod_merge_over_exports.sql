-- Each customer-day as the last export that reached it left it. An export reaches back to the look-back
-- before the newest day of the exports before it.
WITH days AS (
    SELECT * REPLACE (lower(status) AS status),
           timezone((SELECT timezone FROM settings), current_term_start)::DATE AS current_term_start_date,
           timezone((SELECT timezone FROM settings), current_term_end)::DATE AS current_term_end_date
    FROM subscription_exports
    WHERE subscription_id IS NOT NULL AND customer_id IS NOT NULL
), covered AS (
    SELECT *,
           unnest(generate_series(
               current_term_start_date, least(current_term_end_date, timezone('UTC', exported_at)::DATE), INTERVAL 1 DAY
           ))::DATE AS date
    FROM days
), runs AS (
    SELECT exported_at,
           max(max(date)) OVER (ORDER BY exported_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_stored
    FROM covered
    GROUP BY exported_at
)
SELECT DISTINCT ON (customer_id, date)
       customer_id, date, subscription_id, plan_id, status, mrr,
       status = 'active' OR status = 'non_renewing' AS is_active, status = 'trialing' AS is_trial,
       current_term_start_date, current_term_end_date, updated_at
FROM covered
JOIN runs USING (exported_at)
WHERE newest_stored IS NULL OR date >= newest_stored - (SELECT merge_lookback_days FROM settings)
ORDER BY exported_at DESC, list_position(['active', 'trialing', 'non_renewing', 'cancelled'], status) NULLS LAST,
         mrr DESC NULLS LAST, updated_at DESC NULLS LAST, subscription_id DESC, current_term_start_date DESC,
         current_term_end_date DESC NULLS LAST, plan_id DESC NULLS LAST, status DESC NULLS LAST
