SELECT category_name, count(*) AS curated_rows, sum(total)::DOUBLE AS total_sales,
       avg(total::DOUBLE / nullif(transaction_count, 0)) AS avg_transaction
FROM curated
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, category_name
