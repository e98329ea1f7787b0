SELECT *
FROM curated_rows
ORDER BY transaction_date NULLS FIRST, category_id, category_name
LIMIT 10
