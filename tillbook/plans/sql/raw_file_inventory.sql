SELECT source_file, (len(string_split(source_file, '/')) - 1)::INTEGER AS depth,
       count(*) AS line_count, count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (NOT blank AND object IS NULL) AS broken_lines,
       sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
       min(transaction_date) AS first_day, max(transaction_date) AS last_day,
       max(landed_at) AS landed_at
FROM typed_lines
GROUP BY source_file
