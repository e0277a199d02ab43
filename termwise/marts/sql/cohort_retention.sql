-- What remains of each monthly cohort of paying customers.
WITH retained AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
           count(*) FILTER (WHERE balance > 0) AS customers, sum(balance) AS mrr
    FROM $month_end_balances
    GROUP BY ALL
)
SELECT cohort_month, later.months_since, cohort.customers AS cohort_customers, cohort.mrr AS cohort_mrr,
       later.customers AS retained_customers, later.mrr AS retained_mrr,
       later.customers / cohort.customers AS customer_retention,
       later.mrr::DOUBLE / cohort.mrr::DOUBLE AS net_revenue_retention
FROM retained AS cohort
JOIN retained AS later USING (cohort_month)
WHERE cohort.months_since = 0
