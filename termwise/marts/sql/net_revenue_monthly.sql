-- Each month's purchases less its refunds and chargebacks.
SELECT date_trunc('month', transaction_date)::DATE AS month,
       count(*) FILTER (WHERE type = 'purchase') AS purchases,
       count(*) FILTER (WHERE type = 'refund') AS refunds,
       count(*) FILTER (WHERE type = 'chargeback') AS chargebacks,
       coalesce(sum(amount) FILTER (WHERE type = 'purchase'), 0) AS gross_revenue,
       coalesce(sum(abs(amount)) FILTER (WHERE type = 'refund'), 0) AS refunded,
       coalesce(sum(abs(amount)) FILTER (WHERE type = 'chargeback'), 0) AS charged_back,
       gross_revenue - refunded - charged_back AS net_revenue,
       refunds / nullif(purchases, 0) AS refund_rate, chargebacks / nullif(purchases, 0) AS chargeback_rate
FROM $stage_payments
WHERE transaction_date <= (SELECT as_of FROM settings)
GROUP BY month
HAVING purchases + refunds + chargebacks > 0
