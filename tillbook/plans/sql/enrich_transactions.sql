SELECT transaction_id, amount, date, customer_id, category_id,
       name AS category_name, description AS category_description
FROM raw_transactions JOIN dim_category ON category_id = id
