-- The flags of each threshold of the score against the verdicts, by month.
WITH flags AS (
    SELECT date_trunc('month', timezone((SELECT timezone FROM settings), started_at))::DATE AS month,
           unnest([1, 2, 3, 4]) AS threshold, risk_score, is_abuse
    FROM $trial_abuse_score
    JOIN trial_abuse_reviews USING (signup_id)
)
SELECT month, threshold,
       count(*) FILTER (WHERE risk_score >= threshold AND is_abuse) AS true_positives,
       count(*) FILTER (WHERE risk_score >= threshold AND NOT is_abuse) AS false_positives,
       count(*) FILTER (WHERE risk_score < threshold AND is_abuse) AS false_negatives,
       count(*) FILTER (WHERE risk_score < threshold AND NOT is_abuse) AS true_negatives,
       false_positives / nullif(false_positives + true_negatives, 0) AS false_positive_rate,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM flags
GROUP BY month, threshold
