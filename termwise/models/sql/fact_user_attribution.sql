-- Each customer's first, trial and purchase touch.
WITH in_order AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY customer_id
               ORDER BY event_timestamp, is_paid DESC, utm_campaign DESC NULLS LAST, event_name DESC NULLS LAST,
                        utm_source DESC NULLS LAST, utm_medium DESC NULLS LAST
           ) AS place
    FROM $touch_log
), trial AS (
    SELECT DISTINCT ON (customer_id) * FROM in_order WHERE event_name = 'start_trial' ORDER BY place
), sale AS (
    SELECT DISTINCT ON (customer_id) *
    FROM $purchase_touch_candidates
    ORDER BY is_same_day DESC, is_paid DESC, event_timestamp DESC, utm_campaign DESC NULLS LAST,
             event_name DESC NULLS LAST, utm_source DESC NULLS LAST, utm_medium DESC NULLS LAST
)
SELECT customer_id,
       visit.event_timestamp AS first_touch_ts, visit.event_date AS first_touch_date,
       visit.utm_source AS first_touch_source, visit.utm_medium AS first_touch_medium,
       visit.utm_campaign AS first_touch_campaign, visit.is_paid AS first_touch_is_paid,
       trial.event_timestamp AS trial_start_ts, trial.event_date AS trial_start_date,
       trial.utm_source AS trial_source, trial.utm_medium AS trial_medium,
       trial.utm_campaign AS trial_campaign, trial.is_paid AS trial_is_paid,
       sale.purchase_ts, sale.event_timestamp AS purchase_touch_ts, sale.event_date AS purchase_touch_date,
       sale.utm_source AS purchase_source, sale.utm_medium AS purchase_medium,
       sale.utm_campaign AS purchase_campaign, sale.is_paid AS purchase_is_paid,
       if(visit.is_paid, 'paid', 'organic') AS first_touch_channel_group,
       if(trial.is_paid, 'paid', 'organic') AS trial_channel_group,
       if(sale.is_paid, 'paid', 'organic') AS purchase_channel_group
FROM in_order AS visit
LEFT JOIN trial USING (customer_id)
LEFT JOIN sale USING (customer_id)
WHERE visit.place = 1
