SELECT c.*,
       CASE WHEN EXISTS (
           SELECT 1 FROM warehouse_totals w
           WHERE w.transaction_date IS NOT DISTINCT FROM c.transaction_date
             AND w.category_id = c.category_id
       ) THEN 'updated' ELSE 'inserted' END AS action
FROM curated_rows c
UNION ALL BY NAME
SELECT w.*, 'kept' AS action
FROM warehouse_totals w
ANTI JOIN curated_rows c
    ON w.transaction_date IS NOT DISTINCT FROM c.transaction_date AND w.category_id = c.category_id
