-- Each distinct event, in lower case and with empty tags as null.
SELECT DISTINCT event_timestamp, user_id, lower(event_name) AS event_name,
       lower(nullif(utm_source, '')) AS utm_source,
       lower(nullif(utm_medium, '')) AS utm_medium,
       lower(nullif(utm_campaign, '')) AS utm_campaign,
       timezone((SELECT timezone FROM settings), event_timestamp)::DATE AS event_date
FROM raw_events
