-- Tickets by month, plan and topic.
WITH judged AS (SELECT *, timezone('UTC', opened_at)::DATE AS date FROM $support_ticket_sla),
repeats AS (
    SELECT DISTINCT later.ticket_id, true AS is_repeat
    FROM judged AS later JOIN judged AS earlier USING (customer_id, topic)
    WHERE epoch_us(later.opened_at) - epoch_us(earlier.opened_at) BETWEEN 1 AND 720 * 3600e6
)
SELECT date_trunc('month', date)::DATE AS month, plan_id, topic,
       count(*) AS tickets, count(DISTINCT customer_id) AS customers, count(*) FILTER (WHERE reopened) AS reopened_tickets,
       count(*) FILTER (WHERE reply_breached_at IS NOT NULL OR resolution_breached_at IS NOT NULL) AS breached_tickets,
       count(is_repeat) AS repeat_tickets, median(resolution_hours) AS median_resolution_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY month, plan_id) AS topic_share
FROM judged
LEFT JOIN repeats USING (ticket_id)
LEFT JOIN $subscriptions_eod_status USING (customer_id, date)
GROUP BY month, plan_id, topic
