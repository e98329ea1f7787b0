SELECT category_name, sum(total)::DOUBLE AS total_sales,
       sum(transaction_count)::BIGINT AS total_transactions
FROM published
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, category_name
