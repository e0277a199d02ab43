-- The history that one snapshot per export leaves. `tracked` follows each id's latest version from run to run.
WITH RECURSIVE runs AS (
    SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS run FROM subscription_exports GROUP BY exported_at
), exported AS (
    SELECT DISTINCT ON (run, subscription_id) * EXCLUDE (exported_at)
    FROM subscription_exports
    JOIN runs USING (exported_at)
    WHERE subscription_id IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, current_term_start DESC NULLS LAST, status DESC NULLS LAST,
             mrr DESC NULLS LAST, current_term_end DESC NULLS LAST, plan_id DESC NULLS LAST, customer_id DESC NULLS LAST
), tracked AS (
    SELECT DISTINCT subscription_id, 0::BIGINT AS run, false AS is_open, false AS opens, 0 AS version_no,
           NULL::TIMESTAMPTZ AS stamp
    FROM exported
    UNION ALL
    SELECT subscription_id, run, is_open, opens, version_no + opens::INTEGER, if(opens, updated_at, stamp)
    FROM (
        SELECT was.subscription_id, was.run + 1 AS run, now.run IS NOT NULL AS is_open, version_no, stamp, updated_at,
               (now.run IS NOT NULL AND (NOT was.is_open OR updated_at > stamp)) IS TRUE AS opens
        FROM tracked AS was
        LEFT JOIN exported AS now ON now.subscription_id = was.subscription_id AND now.run = was.run + 1
        WHERE was.run < (SELECT max(run) FROM runs)
    )
), closings AS (
    SELECT subscription_id, version_no - opens::INTEGER AS version_no,
           first(if(opens, stamp, exported_at) ORDER BY run) AS valid_to
    FROM tracked
    JOIN runs USING (run)
    WHERE opens OR NOT is_open
    GROUP BY ALL
)
SELECT exported.* EXCLUDE (run), version_no, updated_at AS valid_from, valid_to
FROM exported
JOIN tracked USING (subscription_id, run)
LEFT JOIN closings USING (subscription_id, version_no)
WHERE opens
