-- The daily KPI table.
WITH enriched_days AS $subscriptions_eod_enriched, acquisition_cost AS $daily_acquisition_cost
SELECT * FROM $daily_kpis
