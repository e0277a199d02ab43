-- The signups since the start of the last three months, each with its verdict if it has one.
SELECT DISTINCT signup_id, customer_id, is_abuse
FROM raw_trial_signups
LEFT JOIN trial_abuse_reviews USING (signup_id)
WHERE timezone('UTC', started_at) >= (SELECT date_trunc('month', as_of) - INTERVAL 2 MONTH FROM settings)
