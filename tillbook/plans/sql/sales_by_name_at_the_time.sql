WITH named AS (
    SELECT *,
           coalesce(
               (
                   SELECT first(name ORDER BY loaded_at DESC, load_no DESC, row_no DESC)
                   FROM valid_loads
                   WHERE id = category_id AND loaded_at::DATE <= transaction_date
               ),
               (SELECT min(name) FROM dim_category WHERE id = category_id)
           ) AS category_name
    FROM typed_rows
    WHERE transaction_date IS NOT NULL
)
SELECT date_trunc('month', transaction_date)::DATE AS month, category_id, category_name,
       sum(money)::DOUBLE AS monthly_sales, count(transaction_id) AS transaction_count
FROM named
WHERE category_name IS NOT NULL
GROUP BY ALL
