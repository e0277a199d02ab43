-- The KPI table when the subscription models are current but attribution is still last month's.
WITH attributed AS (WITH settings AS $last_month_settings SELECT * FROM $attribution_as_loaded),
     enriched_days AS $subscriptions_eod_enriched,
     acquisition_cost AS $cost_per_new_customer
SELECT * FROM $daily_kpis
