-- Users who signed up, then started a trial, then bought.
WITH touches AS $touch_log, purchases AS $stage_transactions, signed_up AS (
    SELECT customer_id, min(event_timestamp) AS signup_ts, min(event_date) AS signup_date
    FROM touches
    WHERE event_name = 'signup'
    GROUP BY customer_id
), tried AS (
    SELECT *,
           (SELECT min(event_timestamp) FROM touches
            WHERE customer_id = signed_up.customer_id AND event_name = 'start_trial' AND event_timestamp >= signup_ts
           ) AS trial_ts
    FROM signed_up
), users AS (
    SELECT *,
           EXISTS (SELECT 1 FROM purchases
                   WHERE customer_id = tried.customer_id AND transaction_timestamp >= coalesce(trial_ts, signup_ts)
           ) AS bought
    FROM tried
)
SELECT date_trunc('month', signup_date)::DATE AS signup_month, first_touch_channel_group,
       count(*) AS signups, count(trial_ts) AS trials, count(trial_ts) FILTER (WHERE bought) AS buyers,
       count(*) FILTER (WHERE bought AND trial_ts IS NULL) AS direct_buyers,
       trials / signups AS trial_rate, buyers / nullif(trials, 0) AS purchase_rate
FROM users
JOIN $fact_user_attribution USING (customer_id)
GROUP BY signup_month, first_touch_channel_group
