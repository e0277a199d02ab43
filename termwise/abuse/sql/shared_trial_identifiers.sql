-- The identifiers that several customers used.
SELECT kind, identifier, count(DISTINCT customer_id) AS customers, count(*) AS signups,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM $trial_identifiers
GROUP BY kind, identifier
HAVING customers > 1
