SELECT DISTINCT transaction_id, amount, date, category_id, customer_id
FROM raw_transactions
WHERE transaction_id IS NOT NULL
UNION ALL
SELECT transaction_id, amount, date, category_id, customer_id
FROM raw_transactions
WHERE transaction_id IS NULL
