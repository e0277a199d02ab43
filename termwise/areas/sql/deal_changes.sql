-- One change per opportunity and instant, of those with a known stage up to the as-of day.
SELECT * REPLACE (lower(stage) AS stage), timezone('UTC', changed_at)::DATE AS changed_on,
       list_position(['prospect', 'qualified', 'proposal', 'negotiation', 'lost', 'won'], lower(stage)) AS stage_rank
FROM raw_sales_opportunities
WHERE stage_rank > 0 AND changed_on <= (SELECT as_of FROM settings)
QUALIFY row_number() OVER (
    PARTITION BY opportunity_id, changed_at
    ORDER BY stage_rank DESC, amount DESC NULLS LAST, owner DESC NULLS LAST, customer_id DESC NULLS LAST
) = 1
