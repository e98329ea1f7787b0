WITH pairs AS (SELECT * FROM typed_lines JOIN dim_category ON category_id = id)
SELECT count(*) AS raw_rows,
       count(*) FILTER (object IS NULL) AS broken_rows,
       count(*) FILTER (object IS NOT NULL AND category_id IS NULL) AS no_category_rows,
       count(*) FILTER (category_id IS NOT NULL AND id IS NULL) AS unknown_category_rows,
       count(id) AS matched_rows,
       (SELECT count(*) FROM dim_category) AS dimension_rows,
       (SELECT count(*) FROM pairs) AS enriched_rows,
       (SELECT count(DISTINCT (transaction_date, category_id, name)) FROM pairs) AS curated_rows,
       (SELECT count(transaction_id) FROM pairs) AS counted_transactions
FROM typed_lines LEFT JOIN (SELECT DISTINCT id FROM dim_category) ON category_id = id
WHERE NOT blank
