-- Ledger events whose reported balance is not the previous balance plus the change.
WITH balances AS (
    SELECT event_id, customer_id, event_timestamp, event_type,
           (lag(mrr_after_event_usd, 1, 0) OVER in_order)::BIGINT AS previous_mrr,
           previous_mrr + mrr_delta_usd AS expected_mrr,
           mrr_after_event_usd::BIGINT AS reported_mrr,
           (sum(coalesce(mrr_delta_usd, 0)) OVER in_order)::BIGINT AS running_mrr
    FROM (SELECT DISTINCT * FROM raw_subscription_events WHERE customer_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY event_timestamp, event_id)
)
SELECT *, if(expected_mrr IS NULL OR reported_mrr IS NULL, 'incomplete', 'mismatch') AS finding
FROM balances
WHERE finding = 'incomplete' OR expected_mrr <> reported_mrr
