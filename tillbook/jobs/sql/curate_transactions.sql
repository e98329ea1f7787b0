SELECT transaction_date, category_id, name AS category_name,
       sum(money)::DOUBLE AS total_amount, count(transaction_id) AS transaction_count
FROM typed_lines JOIN dim_category ON category_id = id
GROUP BY ALL
