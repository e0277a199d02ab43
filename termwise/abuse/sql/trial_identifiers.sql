-- Each real identifier of each signup.
SELECT DISTINCT *
FROM (
    SELECT signup_id, customer_id, started_at, unnest(['device', 'payment', 'ip']) AS kind,
           unnest([device_fingerprint, payment_fingerprint, ip_address]) AS identifier
    FROM raw_trial_signups
)
WHERE identifier NOT IN ('', 'unknown')
