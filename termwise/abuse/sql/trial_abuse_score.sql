-- The signs of abuse that were visible when each trial started.
WITH uses AS $trial_identifiers, reuses AS (
    SELECT *
    FROM uses AS this
    SEMI JOIN uses AS other
           ON other.kind = this.kind AND other.identifier = this.identifier
          AND other.customer_id <> this.customer_id AND other.started_at < this.started_at
), signs AS (
    SELECT DISTINCT signup_id, customer_id, started_at,
           signup_id IN (SELECT signup_id FROM reuses WHERE kind = 'device') AS device_reused,
           signup_id IN (SELECT signup_id FROM reuses WHERE kind = 'payment') AS payment_reused,
           signup_id IN (SELECT signup_id FROM reuses WHERE kind = 'ip') AS ip_reused,
           EXISTS (SELECT 1 FROM raw_trial_signups AS other
                   WHERE other.customer_id = this.customer_id AND other.started_at < this.started_at
                     AND other.started_at >= this.started_at - INTERVAL 1440 HOUR) AS repeat_trial
    FROM raw_trial_signups AS this
)
SELECT *, device_reused::INTEGER + payment_reused::INTEGER + ip_reused::INTEGER + repeat_trial::INTEGER AS risk_score,
       CASE risk_score WHEN 0 THEN 'allow' WHEN 1 THEN 'limit' WHEN 2 THEN 'review' ELSE 'delay_features' END AS action
FROM signs
