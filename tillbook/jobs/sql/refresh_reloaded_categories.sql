WITH reloaded AS (
    SELECT id, name FROM dim_category ANTI JOIN valid_loads USING (id)
    UNION ALL
    SELECT id, last(name ORDER BY loaded_at, load_no, row_no) FROM valid_loads GROUP BY id
)
SELECT transaction_date, category_id, name AS category_name,
       sum(money)::DOUBLE AS total_amount, count(transaction_id) AS transaction_count
FROM typed_rows JOIN reloaded ON category_id = id
GROUP BY ALL
