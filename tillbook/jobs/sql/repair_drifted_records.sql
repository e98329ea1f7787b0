WITH offered AS (
    SELECT *,
           CASE WHEN json_type(object, '$.amount') = 'VARCHAR'
                     AND regexp_full_match(object ->> '$.amount', '-?\d+([.,]\d\d?)?')
                THEN replace(object ->> '$.amount', ',', '.')::DOUBLE END AS new_amount,
           CASE WHEN transaction_date IS NULL AND json_type(object, '$.date') = 'VARCHAR'
                     AND regexp_full_match(
                         trim(date, ' '),
                         '\d{4}-\d\d?-\d\d?|\d{8}|\d\d/\d\d/\d{4}|\d{4}(-\d\d){2}T\d\d(:\d\d){2}'
                     )
                THEN try_strptime(
                    trim(date, ' '), ['%Y-%m-%d', '%Y%m%d', '%d/%m/%Y', '%Y-%m-%dT%H:%M:%S']
                )::DATE END AS any_date,
           CASE WHEN year(any_date) > 0 THEN any_date END AS new_date,
           CASE WHEN json_type(object, '$.category_id') = 'VARCHAR'
                     AND regexp_full_match(object ->> '$.category_id', '\d{1,18}')
                THEN (object ->> '$.category_id')::BIGINT
                WHEN json_type(object, '$.category_id') IS NULL
                     AND json_type(object, '$.categoryId') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(object ->> '$.categoryId' AS BIGINT) END AS new_category
    FROM typed_lines
)
SELECT source_file, line_no, coalesce(new_amount, amount) AS amount,
       coalesce(new_date, transaction_date) AS transaction_date,
       coalesce(new_category, category_id) AS category_id,
       concat_ws(
           ',',
           CASE WHEN new_amount IS NOT NULL THEN 'amount' END,
           CASE WHEN new_date IS NOT NULL THEN 'date' END,
           CASE WHEN new_category IS NOT NULL THEN 'category_id' END
       ) AS repairs
FROM offered
WHERE repairs <> ''
