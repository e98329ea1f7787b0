SELECT month, category_id,
       (rank() OVER (PARTITION BY month, category_id ORDER BY money DESC))::INTEGER AS amount_rank,
       transaction_id, transaction_date, customer_id, money::DOUBLE AS amount
FROM (
    SELECT DISTINCT date_trunc('month', transaction_date)::DATE AS month, category_id,
           transaction_id, transaction_date, customer_id, money
    FROM typed_rows
    WHERE transaction_date IS NOT NULL AND category_id IS NOT NULL AND money IS NOT NULL
)
QUALIFY amount_rank <= 3
