-- The known customers who are active on the as-of day, and whether their subscription has given notice.
SELECT state.*, (lower(newest.status) IN ('non_renewing', 'cancelled')) IS TRUE AS gave_notice
FROM $subscriptions_eod_status AS state
JOIN $newest_versions AS newest USING (subscription_id)
WHERE state.customer_id IS NOT NULL AND is_active AND date = (SELECT as_of FROM settings)
