-- What covers each day of the calendar.
WITH calendar AS (
    SELECT unnest(generate_series(
               min(current_term_start_date), (SELECT as_of FROM settings), INTERVAL 1 DAY
           ))::DATE AS date
    FROM $stage_subscriptions
)
SELECT date, count(subscription_id) AS versions, count(DISTINCT subscription_id) AS subscriptions,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE current_term_start_date = date) AS starting,
       count(*) FILTER (WHERE current_term_end_date = date) AS ending
FROM calendar
LEFT JOIN $covered_days USING (date)
GROUP BY date
