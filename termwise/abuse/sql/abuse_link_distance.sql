-- A breadth-first search from all confirmed abusers. A hop is two steps: to an identifier and on to a customer.
WITH RECURSIVE links AS $customer_links, reached (node, steps, abuser) USING KEY (node) AS (
    SELECT DISTINCT struct_pack(kind := 'customer', id := customer_id), 0, customer_id
    FROM raw_trial_signups
    JOIN trial_abuse_reviews USING (signup_id)
    WHERE is_abuse
    UNION ALL
    SELECT neighbour, min(steps) + 1, min(abuser)
    FROM reached
    JOIN links USING (node)
    WHERE neighbour NOT IN (SELECT node FROM recurring.reached)
    GROUP BY neighbour
)
SELECT node.id AS customer_id, steps // 2 AS hops, abuser AS nearest_abuser FROM reached WHERE node.kind = 'customer'
