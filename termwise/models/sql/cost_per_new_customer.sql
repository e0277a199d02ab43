-- Daily spend over the first touches of `attributed`. Dividing whole billionths keeps the rounding exact.
WITH spent AS (
    SELECT spend_date AS date, sum(cost) AS total_spend,
           sum(if(regexp_matches(lower(campaign), 'paid|brand|retarget|acq|prospecting'), cost, 0)) AS paid_spend
    FROM $stage_marketing_spend
    WHERE spend_date IS NOT NULL
    GROUP BY spend_date
), won AS (
    SELECT first_touch_date AS date, count(customer_id) AS new_customers,
           count(customer_id) FILTER (WHERE first_touch_is_paid) AS paid_new_customers
    FROM attributed
    GROUP BY first_touch_date
)
SELECT *,
       (((total_spend * 2000000000)::HUGEINT + sign(total_spend) * new_customers)
        // nullif(2 * new_customers, 0))::DECIMAL(28, 0) * 0.000000001 AS cac_blended,
       (((paid_spend * 2000000000)::HUGEINT + sign(paid_spend) * paid_new_customers)
        // nullif(2 * paid_new_customers, 0))::DECIMAL(28, 0) * 0.000000001 AS cac_paid_only
FROM spent
FULL JOIN won USING (date)
