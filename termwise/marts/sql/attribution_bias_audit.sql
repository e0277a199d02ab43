-- Buyers by the channel that first touch, the purchase rule and plain last touch would each credit.
WITH windows AS (
    SELECT customer_id, if(last(is_paid ORDER BY event_timestamp, is_paid), 'paid', 'organic') AS last_touch_group,
           bool_or(is_paid) AS had_paid_touch, bool_and(event_name IS NOT DISTINCT FROM 'purchase') AS credits_itself
    FROM $purchase_touch_candidates
    GROUP BY customer_id
), buyers AS (
    SELECT *, timezone((SELECT timezone FROM settings), purchase_ts)::DATE AS purchase_date
    FROM $fact_user_attribution
    JOIN windows USING (customer_id)
)
SELECT first_touch_channel_group, purchase_channel_group, last_touch_group, had_paid_touch, count(*) AS customers,
       count(*) FILTER (WHERE purchase_touch_date = purchase_date) AS same_day_touches,
       count(*) FILTER (WHERE credits_itself) AS only_purchase_events
FROM buyers
GROUP BY ALL
