-- Steps in both directions between each customer and their devices and payment instruments.
WITH uses AS (
    SELECT DISTINCT struct_pack(kind := 'customer', id := customer_id) AS customer,
           struct_pack(kind, id := identifier) AS instrument
    FROM $trial_identifiers
    WHERE kind <> 'ip'
)
SELECT customer AS node, instrument AS neighbour FROM uses
UNION ALL
SELECT instrument, customer FROM uses
