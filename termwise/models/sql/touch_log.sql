-- Each event, classed as paid if one of its tags contains a word that marks paid marketing.
SELECT user_id AS customer_id, event_timestamp, event_date, event_name, utm_source, utm_medium, utm_campaign,
       (regexp_matches(utm_medium, 'cpc|ppc|paid|display|affiliate')
        OR regexp_matches(utm_source, 'google_ads|facebook|instagram|linkedin|tiktok|bing')
        OR regexp_matches(utm_campaign, 'brand|retarget|acq|prospecting')) IS TRUE AS is_paid
FROM $stage_events
