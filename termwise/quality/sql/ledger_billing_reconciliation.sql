-- Customers whose last ledger balance is a dollar or more from the MRR that they pay on the as-of day.
WITH balances AS (
    SELECT DISTINCT ON (customer_id) customer_id, mrr_after_event_usd
    FROM raw_subscription_events
    WHERE mrr_after_event_usd IS NOT NULL AND timezone('UTC', event_timestamp)::DATE <= (SELECT as_of FROM settings)
    ORDER BY event_timestamp DESC, event_id DESC
), paying AS (
    SELECT * FROM $subscriptions_eod_status WHERE is_active AND date = (SELECT as_of FROM settings)
)
SELECT customer_id, subscription_id, coalesce(mrr_after_event_usd, 0)::DECIMAL(38, 9) AS ledger_mrr,
       coalesce(mrr, 0) AS billing_mrr, ledger_mrr - billing_mrr AS difference,
       CASE WHEN billing_mrr = 0 THEN 'ledger_only'
            WHEN ledger_mrr = 0 THEN 'billing_only'
            ELSE 'amounts_differ' END AS finding
FROM balances
FULL JOIN paying USING (customer_id)
WHERE customer_id IS NOT NULL AND abs(difference) >= 1
