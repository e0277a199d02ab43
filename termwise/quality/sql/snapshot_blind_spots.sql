-- What happened to a subscription since it was last exported that a snapshot by update stamp gets wrong.
WITH exported AS (
    SELECT DISTINCT ON (subscription_id, exported_at) *,
           row(customer_id, plan_id, lower(status), current_term_start, current_term_end, mrr) AS terms
    FROM (SELECT *, dense_rank() OVER (ORDER BY exported_at) AS run FROM subscription_exports)
    WHERE subscription_id IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, current_term_start DESC NULLS LAST, status DESC NULLS LAST,
             mrr DESC NULLS LAST, current_term_end DESC NULLS LAST, plan_id DESC NULLS LAST, customer_id DESC NULLS LAST
), stays AS (
    SELECT *, run - row_number() OVER own AS stay, lag(run) OVER own IS DISTINCT FROM run - 1 AS arrives
    FROM exported
    WINDOW own AS (PARTITION BY subscription_id ORDER BY run)
)
SELECT now.subscription_id, now.exported_at, was.exported_at AS last_exported_at,
       now.updated_at, was.updated_at AS last_updated_at,
       CASE WHEN now.run > was.run + 1 THEN 'came_back'
            WHEN now.updated_at < was.updated_at THEN 'stamp_went_back'
            WHEN now.updated_at IS NOT NULL AND now.updated_at IS DISTINCT FROM was.updated_at AND EXISTS (
                SELECT 1
                FROM stays AS earlier
                WHERE earlier.subscription_id = now.subscription_id AND earlier.stay = now.stay AND earlier.run < now.run
                  AND (earlier.updated_at >= now.updated_at OR earlier.updated_at IS NULL AND earlier.arrives)
            ) THEN 'stamp_ignored'
            WHEN (now.updated_at IS NULL OR now.updated_at = was.updated_at) AND now.terms IS DISTINCT FROM was.terms
            THEN 'changed_silently' END AS finding
FROM stays AS now
ASOF JOIN stays AS was ON was.subscription_id = now.subscription_id AND now.run > was.run
WHERE finding IS NOT NULL
