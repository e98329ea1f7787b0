WITH names AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY lower(trim(name, ' '))) > 1 AS clashes
    FROM dim_category
)
SELECT id, count(*) AS dimension_rows, count(DISTINCT name) AS distinct_names,
       bool_or(clashes) AS name_clash, coalesce(max(n), 0) AS raw_rows,
       coalesce(max(n), 0) * (count(*) - 1) AS surplus_rows
FROM names
LEFT JOIN (SELECT category_id AS id, count(*) AS n FROM raw_transactions GROUP BY ALL) USING (id)
GROUP BY id
