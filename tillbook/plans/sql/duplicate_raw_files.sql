SELECT source_file,
       first(source_file) OVER (PARTITION BY content ORDER BY first_landed, source_file)
           AS original_file,
       len(content) AS line_count
FROM (
    SELECT source_file, list(line_text ORDER BY line_no) AS content, min(landed_at) AS first_landed
    FROM raw_lines
    GROUP BY ALL
)
QUALIFY source_file <> original_file
