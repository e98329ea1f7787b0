WITH traced AS (
    SELECT source_file,
           first(source_file) OVER (PARTITION BY line_text ORDER BY landed_at, source_file)
               AS original_file
    FROM line_objects
    WHERE NOT blank
), files AS (
    SELECT source_file AS file, count(*) AS lines, count_if(source_file = original_file) AS own
    FROM traced
    GROUP BY ALL
)
SELECT source_file, original_file, count(*) AS repeated_lines, later.lines AS line_count,
       count(*) / later.lines AS repeated_share,
       CASE WHEN 4 * count(*) < least(later.lines, earlier.lines) THEN 'stray_lines'
            WHEN later.own = 0 AND later.lines = earlier.lines THEN 'whole_copy'
            ELSE 'partial_upload' END AS kind
FROM traced
JOIN files AS later ON later.file = source_file
JOIN files AS earlier ON earlier.file = original_file
WHERE source_file <> original_file
GROUP BY source_file, original_file, later.lines, later.own, earlier.lines
