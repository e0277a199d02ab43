-- The settings as of the close of the month before.
SELECT * REPLACE (date_trunc('month', as_of)::DATE - 1 AS as_of) FROM settings
