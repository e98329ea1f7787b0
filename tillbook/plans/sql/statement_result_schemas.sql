SELECT statement_id, place::INTEGER AS position, entry.name AS column_name, entry.type_name,
       CASE WHEN entry.type_name = 'int4' THEN 'int' ELSE 'string' END AS spark_type
FROM (
    SELECT statement_id, unnest(column_metadata) AS entry,
           generate_subscripts(column_metadata, 1) AS place
    FROM (
        SELECT * FROM statement_pages QUALIFY page_no = min(page_no) OVER (PARTITION BY statement_id)
    )
)
