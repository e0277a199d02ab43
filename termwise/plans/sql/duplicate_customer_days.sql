-- The customer-days that the merged table holds more than once.
SELECT *
FROM (SELECT customer_id, date, count(*) AS records FROM $eod_status_incremental GROUP BY ALL)
WHERE records > 1
