-- The first trials of the two months before this one, and whether a purchase followed within 720 hours.
SELECT customer_id,
       EXISTS (SELECT 1 FROM $stage_transactions AS purchase
               WHERE purchase.customer_id = trial.customer_id
                 AND transaction_timestamp BETWEEN trial_start_ts AND trial_start_ts + INTERVAL 720 HOUR) AS converted
FROM $fact_user_attribution AS trial
WHERE date_diff('month', trial_start_date, (SELECT as_of FROM settings)) IN (1, 2)
