-- Relations that the SQL statements of expected results share, in DuckDB's dialect.
typed_rows AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
                THEN try_cast(date AS DATE) END AS transaction_date,
           try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM raw_transactions
),
curated_cells AS (
    SELECT transaction_date, category_id, name AS category_name,
           landed_at >= TIMESTAMP '2025-01-01' AS is_new,
           sum(money) AS total, count(transaction_id) AS transaction_count
    FROM typed_rows JOIN dim_category ON category_id = id
    GROUP BY ALL
),
curated AS (
    SELECT transaction_date, category_id, category_name,
           sum(total) AS total, sum(transaction_count)::BIGINT AS transaction_count
    FROM curated_cells
    GROUP BY ALL
),
curated_rows AS (
    SELECT transaction_date, category_id, category_name,
           total::DOUBLE AS total_amount, transaction_count
    FROM curated
),
published AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month
    FROM curated
    WHERE year(transaction_date) = 2024
),
published_days AS (
    SELECT DATE '2024-01-01' + range::INTEGER AS transaction_date FROM range(366)
),
daily_series AS (
    SELECT category_id, transaction_date, coalesce(sum(total), 0) AS sales
    FROM (
        SELECT category_id, DATE '2024-01-01' + unnest(range(-28, 366))::INTEGER AS transaction_date
        FROM (SELECT DISTINCT category_id FROM curated)
    )
    LEFT JOIN curated USING (category_id, transaction_date)
    GROUP BY ALL
),
basket_items AS (
    SELECT DISTINCT customer_id, transaction_date, category_id
    FROM typed_rows
    WHERE customer_id <> 'CU000000000' AND transaction_date IS NOT NULL AND category_id IS NOT NULL
),
basket_total AS (
    SELECT count(DISTINCT (customer_id, transaction_date)) AS all_baskets FROM basket_items
),
valid_loads AS (
    SELECT *
    FROM category_loads
    WHERE id IS NOT NULL AND length(name) <= 100 AND coalesce(length(description), 0) <= 255
),
line_objects AS (
    SELECT *,
           regexp_full_match(line_text, '[ \t]*') AS blank,
           CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                THEN line_text END AS object
    FROM raw_lines
),
line_records AS (
    SELECT *,
           object ->> '$.transaction_id' AS transaction_id,
           CASE WHEN json_type(object, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(object ->> '$.amount' AS DOUBLE) END AS amount,
           object ->> '$.date' AS date,
           CASE WHEN json_type(object, '$.category_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(object ->> '$.category_id' AS BIGINT) END AS category_id,
           object ->> '$.customer_id' AS customer_id
    FROM line_objects
),
typed_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
                THEN try_cast(date AS DATE) END AS transaction_date,
           try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM line_records
),
statement_fields AS (
    SELECT statement_id, page_no, record_no,
           record[list_position(names, 'id')] AS id,
           record[list_position(names, 'name')] AS name,
           record[list_position(names, 'description')] AS description
    FROM (
        SELECT statement_id, page_no, [entry.name FOR entry IN column_metadata] AS names,
               unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM statement_pages
    )
),
fetched_names AS (
    SELECT statement_id,
           CASE WHEN f.id.is_null IS NOT TRUE THEN f.id.long_value END AS id,
           CASE WHEN f.name.is_null IS NOT TRUE THEN f.name.string_value END AS name
    FROM statement_fields f
)
