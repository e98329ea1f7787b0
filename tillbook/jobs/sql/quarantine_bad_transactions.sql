SELECT transaction_id, amount, date, category_id, customer_id, source_file,
       concat_ws(
           ',',
           CASE WHEN transaction_id IS NULL THEN 'missing_id' END,
           CASE WHEN money IS NULL THEN 'bad_amount' END,
           CASE WHEN transaction_date IS NULL THEN 'bad_date' END,
           CASE WHEN category_id IS NULL THEN 'missing_category'
                WHEN id IS NULL THEN 'unknown_category' END
       ) AS reasons
FROM typed_rows LEFT JOIN (SELECT DISTINCT id FROM dim_category) ON category_id = id
WHERE reasons <> ''
