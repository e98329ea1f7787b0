SELECT transaction_id, amount, date, category_id, customer_id
FROM line_records
WHERE object IS NOT NULL
