-- The customers who were known to be paying at the close of the month before last, and what became of them.
WITH earlier AS (
    WITH settings AS $last_month_settings
    SELECT * FROM $eod_status_last_month WHERE date = (SELECT as_of FROM $last_month_settings)
), later AS (
    SELECT * FROM $subscriptions_eod_status WHERE is_active AND date = (SELECT as_of FROM settings)
)
SELECT customer_id, earlier.mrr, later.date IS NULL AS churned, (later.mrr > earlier.mrr) IS TRUE AS expanded
FROM earlier
LEFT JOIN later USING (customer_id)
WHERE customer_id IS NOT NULL AND earlier.is_active
