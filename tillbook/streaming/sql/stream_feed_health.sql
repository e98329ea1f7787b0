SELECT landed_at::DATE AS landed_date, count(*) AS line_count,
       count(*) FILTER (object IS NULL) AS broken_lines,
       count(*) FILTER (object IS NOT NULL AND id IS NULL) AS unmatched_lines,
       (broken_lines + unmatched_lines) / line_count AS lost_share, lost_share > 0.05 AS alert
FROM line_records LEFT JOIN (SELECT DISTINCT id FROM dim_category) ON category_id = id
WHERE NOT blank
GROUP BY landed_date
