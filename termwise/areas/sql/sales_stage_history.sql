-- Each deal's spells in a stage.
WITH marked AS (
    SELECT *, stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY opportunity_id ORDER BY changed_at) AS enters
    FROM $deal_changes
), numbered AS (
    SELECT *, sum(enters::INTEGER) OVER (PARTITION BY opportunity_id ORDER BY changed_at)::INTEGER AS spell_no FROM marked
)
SELECT opportunity_id, spell_no, stage, min(changed_at) AS entered_at,
       lead(min(changed_at)) OVER (PARTITION BY opportunity_id ORDER BY spell_no) AS left_at,
       last(customer_id ORDER BY changed_at) AS customer_id, last(owner ORDER BY changed_at) AS owner,
       last(amount ORDER BY changed_at) AS amount
FROM numbered
GROUP BY opportunity_id, spell_no, stage
