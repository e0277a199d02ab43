-- Each customer with all those that chains of shared devices and payment instruments lead to.
WITH RECURSIVE links AS $customer_links, reachable (customer_id, node) AS (
    SELECT node.id, node FROM links WHERE node.kind = 'customer'
    UNION
    SELECT customer_id, neighbour FROM reachable JOIN links USING (node)
), trials AS (
    SELECT customer_id AS member, count(DISTINCT signup_id) AS signups FROM raw_trial_signups GROUP BY customer_id
)
SELECT customer_id, min(member) AS ring_id, count(*) AS ring_customers, sum(signups)::BIGINT AS ring_signups
FROM reachable
JOIN trials ON node.kind = 'customer' AND node.id = member
GROUP BY customer_id
HAVING ring_customers > 1
