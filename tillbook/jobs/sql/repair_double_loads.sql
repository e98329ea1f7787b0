SELECT *, count(*) OVER (PARTITION BY transaction_date, category_id) > 1 AS conflicting
FROM (
    SELECT transaction_date, category_id, category_name, total_amount, transaction_count,
           count(*) AS copies
    FROM warehouse_totals
    GROUP BY ALL
)
