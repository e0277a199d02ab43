-- Each day's tickets and breaches, and churn with and without a breach in the 30 days before.
WITH tickets AS (
    SELECT customer_id, timezone('UTC', opened_at)::DATE AS opened,
           if(resolved_at < opened_at, opened, timezone('UTC', resolved_at)::DATE) AS resolved,
           timezone('UTC', reply_breached_at)::DATE AS unanswered,
           timezone('UTC', resolution_breached_at)::DATE AS overdue
    FROM $support_ticket_sla
), calendar AS (
    SELECT unnest(generate_series(min(opened), (SELECT as_of FROM settings), INTERVAL 1 DAY))::DATE AS date FROM tickets
), levels AS (
    SELECT date, count(*) FILTER (WHERE opened = date) AS opened_tickets,
           count(*) FILTER (WHERE resolved = date) AS resolved_tickets,
           count(*) FILTER (WHERE (resolved <= date) IS NOT TRUE) AS open_tickets,
           count(*) FILTER (WHERE (resolved <= date) IS NOT TRUE AND overdue <= date) AS overdue_tickets,
           count(*) FILTER (WHERE unanswered = date) AS reply_breaches,
           count(*) FILTER (WHERE overdue = date) AS resolution_breaches
    FROM calendar JOIN tickets ON opened <= date
    GROUP BY date
), exposed AS (
    SELECT DISTINCT customer_id, breach + delay::INTEGER AS date, true AS breached
    FROM (SELECT customer_id, unnest([unanswered, overdue]) AS breach FROM tickets), generate_series(1, 30) AS delays (delay)
), live AS (
    SELECT date, churn_flag, breached
    FROM $subscriptions_eod_enriched LEFT JOIN exposed USING (customer_id, date)
    WHERE customer_id IS NOT NULL AND prev_status IN ('active', 'non_renewing', 'trialing')
), counted AS (
    SELECT levels.*, count(churn_flag) AS live_customers, count(*) FILTER (WHERE churn_flag = 1) AS churned_customers,
           count(breached) AS breached_customers, count(breached) FILTER (WHERE churn_flag = 1) AS breached_churned
    FROM levels LEFT JOIN live USING (date)
    GROUP BY ALL
)
SELECT *, breached_churned / nullif(breached_customers, 0) AS churn_rate_breached,
       (churned_customers - breached_churned) / nullif(live_customers - breached_customers, 0) AS churn_rate_other
FROM counted
