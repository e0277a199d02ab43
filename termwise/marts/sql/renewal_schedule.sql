-- The MRR that comes up for renewal by week and plan.
SELECT date_trunc('week', current_term_end_date)::DATE AS renewal_week, plan_id,
       count(*) AS customers, coalesce(sum(mrr), 0) AS renewing_mrr,
       count(*) FILTER (WHERE gave_notice) AS notice_customers,
       coalesce(sum(mrr) FILTER (WHERE gave_notice), 0) AS notice_mrr
FROM $paying_accounts
GROUP BY ALL
