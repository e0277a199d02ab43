-- The latest statement of each purchase.
SELECT * FROM $stage_payments WHERE type = 'purchase'
