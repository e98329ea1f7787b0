SELECT statement_id, page_no, record_no::INTEGER AS record_no,
       CASE WHEN f.id.is_null IS NOT TRUE THEN f.id.long_value END AS id,
       CASE WHEN f.name.is_null IS NOT TRUE
            THEN coalesce(f.name.string_value, f.name.long_value::VARCHAR) END AS name,
       CASE WHEN f.description.is_null IS NOT TRUE
            THEN coalesce(f.description.string_value, f.description.long_value::VARCHAR) END
           AS description
FROM statement_fields f
