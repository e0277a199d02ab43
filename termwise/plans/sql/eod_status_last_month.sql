-- The end-of-day table as it was built at the close of the month before.
WITH settings AS $last_month_settings
SELECT * FROM $eod_status_as_loaded
