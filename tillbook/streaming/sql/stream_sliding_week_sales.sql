SELECT transaction_date - back::INTEGER AS first_day,
       transaction_date - back::INTEGER + 6 AS last_day, name AS category_name,
       sum(money)::DOUBLE AS total_sales, count(transaction_id) AS total_transactions
FROM typed_rows JOIN dim_category ON category_id = id, range(7) offsets(back)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
