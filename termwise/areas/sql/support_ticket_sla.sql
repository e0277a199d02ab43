-- The newest version of each ticket, with the deadlines that it missed.
WITH versions AS (
    SELECT * REPLACE (lower(priority) AS priority, lower(topic) AS topic),
           (SELECT timezone('UTC', (as_of + 1)::TIMESTAMP) FROM settings) AS cutoff
    FROM raw_support_tickets
), known AS (
    SELECT *,
           opened_at + to_hours(CASE priority WHEN 'urgent' THEN 1 WHEN 'high' THEN 4 ELSE 24 END) AS reply_due,
           opened_at + to_hours(CASE priority WHEN 'urgent' THEN 8 WHEN 'high' THEN 24 ELSE 72 END) AS resolution_due
    FROM versions
    WHERE opened_at < cutoff AND updated_at < cutoff
)
SELECT * EXCLUDE (cutoff, reply_due, resolution_due),
       if(least(first_reply_at, resolved_at, cutoff) > reply_due, reply_due, NULL) AS reply_breached_at,
       if(least(resolved_at, cutoff) > resolution_due, resolution_due, NULL) AS resolution_breached_at,
       if(resolved_at < opened_at, 0, (epoch_us(resolved_at) - epoch_us(opened_at)) / 3600e6) AS resolution_hours,
       ticket_id IN (
           SELECT ticket_id
           FROM known AS closed JOIN known AS again USING (ticket_id)
           WHERE closed.resolved_at IS NOT NULL AND again.resolved_at IS NULL AND again.updated_at > closed.updated_at
       ) AS reopened
FROM known
QUALIFY row_number() OVER (
    PARTITION BY ticket_id
    ORDER BY updated_at DESC, resolved_at DESC NULLS LAST, first_reply_at DESC NULLS LAST, opened_at DESC,
             priority DESC NULLS LAST, topic DESC NULLS LAST, customer_id DESC NULLS LAST
) = 1
