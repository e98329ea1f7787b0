WITH dated AS (
    SELECT *,
           date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM typed_rows
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS members FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, max(members) AS cohort_size,
       count(DISTINCT customer_id) / max(members) AS retention,
       coalesce(sum(money), 0)::DOUBLE AS sales
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY ALL
