SELECT * FROM curated_rows
UNION ALL BY NAME
SELECT * FROM warehouse_totals
