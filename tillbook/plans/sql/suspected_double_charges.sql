SELECT customer_id, transaction_date, category_id, money AS amount,
       count(DISTINCT transaction_id) AS charges, min(transaction_id) AS first_transaction_id,
       (money * (count(DISTINCT transaction_id) - 1))::DOUBLE AS overcharge
FROM typed_rows
WHERE customer_id <> 'CU000000000' AND money > 0
  AND transaction_date IS NOT NULL AND category_id IS NOT NULL
GROUP BY customer_id, transaction_date, category_id, money
HAVING charges > 1
