SELECT source_file, line_no, transaction_id, amount, date, category_id, customer_id,
       object IS NULL
           OR (amount IS NULL AND (object ->> '$.amount') IS NOT NULL)
           OR (category_id IS NULL AND (object ->> '$.category_id') IS NOT NULL) AS malformed
FROM line_records
WHERE NOT blank
