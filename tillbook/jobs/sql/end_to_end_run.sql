WITH reloaded AS (
    SELECT id, name FROM dim_category WHERE id NOT IN (SELECT id FROM valid_loads)
    UNION ALL
    SELECT id, name
    FROM valid_loads
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY loaded_at DESC, load_no DESC, row_no DESC
    ) = 1
)
SELECT name AS category_name, sum(money)::DOUBLE AS total_sales,
       count(transaction_id) AS total_transactions
FROM typed_lines JOIN reloaded ON category_id = id
WHERE year(transaction_date) = 2024
GROUP BY ALL
