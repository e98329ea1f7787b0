SELECT c.*,
       EXISTS (
           SELECT 1 FROM typed_rows t
           WHERE t.landed_at >= TIMESTAMP '2025-01-01'
             AND t.transaction_date IS NOT DISTINCT FROM c.transaction_date
       ) AS refreshed
FROM curated_rows c
