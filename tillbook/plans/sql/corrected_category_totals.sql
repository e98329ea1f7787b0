SELECT transaction_date, category_id, name AS category_name,
       sum(money)::DOUBLE AS total_amount, count(transaction_id) AS transaction_count
FROM (
    SELECT *
    FROM typed_rows
    QUALIFY transaction_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY landed_at DESC, source_file DESC, amount DESC NULLS LAST, date DESC NULLS LAST,
                 category_id DESC NULLS LAST, customer_id DESC NULLS LAST
    )
)
JOIN dim_category ON category_id = id
GROUP BY ALL
