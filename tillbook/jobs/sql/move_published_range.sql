SELECT date_trunc('month', transaction_date)::DATE AS month,
       count(DISTINCT transaction_date) AS selling_days, sum(total)::DOUBLE AS total_sales,
       sum(transaction_count)::BIGINT AS total_transactions,
       DATE '2024-07-01' AS range_start, DATE '2025-06-30' AS range_end
FROM curated
WHERE transaction_date BETWEEN range_start AND range_end
GROUP BY ALL
