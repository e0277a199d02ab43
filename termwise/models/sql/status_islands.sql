-- Each customer's spells of unchanged status.
WITH customer_days AS $subscriptions_eod_status
SELECT customer_id, spell AS status_segment, min(date) AS first_date, max(date) AS last_date,
       count(*) AS covered_days,
       first(status ORDER BY date) AS first_status, last(status ORDER BY date) AS last_status,
       count(DISTINCT current_term_start_date) AS billing_cycles
FROM $days_in_sequence
GROUP BY customer_id, spell
