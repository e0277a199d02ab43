-- Each purchase with the most recent of its customer's versions that were valid at that instant.
SELECT transaction_id, purchase.customer_id, transaction_timestamp, amount,
       count(version_no) OVER (PARTITION BY transaction_id) AS valid_versions,
       subscription_id, version_no, plan_id, status, mrr
FROM $stage_transactions AS purchase
LEFT JOIN $subscription_snapshot_history AS history
       ON history.customer_id = purchase.customer_id
      AND valid_from <= transaction_timestamp AND transaction_timestamp < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY valid_from DESC, subscription_id DESC, version_no DESC
) = 1
