SELECT transaction_date, category_id, (sum(money) FILTER (NOT late))::DOUBLE AS total_amount,
       count(transaction_id) FILTER (NOT late) AS transaction_count,
       count(*) FILTER (late) AS late_rows
FROM (SELECT *, landed_at::DATE - transaction_date > 7 AS late FROM typed_rows)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
