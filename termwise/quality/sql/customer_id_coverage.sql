-- Customer ids by the feeds that know them.
WITH sightings (feed, id, amount) AS (
    SELECT 'purchases', customer_id, amount FROM $stage_transactions
    UNION ALL SELECT 'events', user_id, NULL FROM $stage_events
    UNION ALL SELECT 'subscriptions', customer_id, NULL FROM $stage_subscriptions
    UNION ALL SELECT 'list', customer_id, NULL FROM raw_customers
), ids AS (
    SELECT bool_or(feed = 'events') AS in_events, bool_or(feed = 'subscriptions') AS in_subscriptions,
           bool_or(feed = 'purchases') AS in_purchases, bool_or(feed = 'list') AS in_customer_list,
           sum(amount) AS amount
    FROM sightings
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT * EXCLUDE (amount), count(*) AS customers, coalesce(sum(amount), 0) AS purchase_amount FROM ids GROUP BY ALL
