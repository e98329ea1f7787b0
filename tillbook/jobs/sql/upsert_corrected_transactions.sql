SELECT transaction_id, amount, date, category_id, customer_id, source_file, landed_at,
       count(*) OVER (PARTITION BY transaction_id) AS deliveries
FROM raw_transactions
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY landed_at DESC, source_file DESC, amount DESC NULLS LAST, date DESC NULLS LAST,
             category_id DESC NULLS LAST, customer_id DESC NULLS LAST
) = 1
