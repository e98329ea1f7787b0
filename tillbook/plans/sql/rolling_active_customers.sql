WITH visits AS (
    SELECT DISTINCT customer_id, transaction_date AS visited_on,
           min(transaction_date) OVER (PARTITION BY customer_id) AS first_visit
    FROM typed_rows
    WHERE customer_id IS NOT NULL
)
SELECT transaction_date,
       count(DISTINCT customer_id) FILTER (visited_on = transaction_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (visited_on > transaction_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d,
       count(DISTINCT customer_id) FILTER (first_visit = transaction_date) AS new_customers
FROM published_days
LEFT JOIN visits ON visited_on BETWEEN transaction_date - 29 AND transaction_date
GROUP BY ALL
