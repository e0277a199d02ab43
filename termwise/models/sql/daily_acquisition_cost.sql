-- Spend, newly touched customers and their cost per day.
WITH attributed AS $fact_user_attribution
SELECT * FROM $cost_per_new_customer
