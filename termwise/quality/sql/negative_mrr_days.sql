-- The customer-days whose winning version has a negative MRR.
SELECT * FROM $subscriptions_eod_status WHERE mrr < 0
