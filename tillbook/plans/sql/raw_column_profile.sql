WITH cells AS (
    SELECT 'transaction_id' AS column_name, transaction_id AS value FROM raw_transactions
    UNION ALL SELECT 'amount', if(amount = 0, '0', amount::VARCHAR) FROM raw_transactions
    UNION ALL SELECT 'date', date FROM raw_transactions
    UNION ALL SELECT 'category_id', category_id::VARCHAR FROM raw_transactions
    UNION ALL SELECT 'customer_id', customer_id FROM raw_transactions
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_rows,
       count(value) AS distinct_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows
FROM unnest(['transaction_id', 'amount', 'date', 'category_id', 'customer_id']) fields(column_name)
LEFT JOIN (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL) USING (column_name)
GROUP BY ALL
