SELECT transaction_date, category_id, name AS category_name,
       sum(money)::DOUBLE AS total_amount, count(transaction_id) AS transaction_count
FROM typed_rows JOIN fetched_names ON category_id = id
WHERE statement_id = (
    SELECT statement_id FROM statement_pages ORDER BY fetched_at DESC, statement_id DESC LIMIT 1
)
GROUP BY ALL
