WITH records AS (
    SELECT statement_id, page_no, column_metadata,
           unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM statement_pages
), entries AS (
    SELECT *, unnest(column_metadata) AS entry, generate_subscripts(column_metadata, 1) AS place
    FROM records
), fields AS (
    SELECT *, record[place] AS field, record[place].is_null IS NOT TRUE AS is_given FROM entries
)
SELECT statement_id, page_no, record_no::INTEGER AS record_no, place::INTEGER AS position,
       entry.name AS column_name,
       CASE WHEN entry.type_name = 'int4' THEN 'int' ELSE 'string' END AS spark_type,
       CASE WHEN is_given AND spark_type = 'int' THEN try_cast(field.long_value AS INTEGER) END
           AS int_value,
       CASE WHEN is_given AND spark_type = 'string'
            THEN coalesce(field.string_value, field.long_value::VARCHAR) END AS text_value
FROM fields
