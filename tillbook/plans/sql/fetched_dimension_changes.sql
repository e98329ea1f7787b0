WITH fetches AS (
    SELECT statement_id,
           lag(statement_id) OVER (ORDER BY max(fetched_at), statement_id) AS previous_statement_id
    FROM statement_pages
    GROUP BY statement_id
    QUALIFY previous_statement_id IS NOT NULL
),
has AS (SELECT fetches.*, id, name FROM fetches JOIN fetched_names USING (statement_id)),
had AS (
    SELECT fetches.*, id, name
    FROM fetches JOIN fetched_names ON previous_statement_id = fetched_names.statement_id
)
SELECT statement_id, id, name, change, previous_statement_id
FROM (
    SELECT *, 'added' AS change FROM (SELECT * FROM has EXCEPT SELECT * FROM had)
    UNION ALL
    SELECT *, 'removed' FROM (SELECT * FROM had EXCEPT SELECT * FROM has)
)
WHERE id IS NOT NULL
