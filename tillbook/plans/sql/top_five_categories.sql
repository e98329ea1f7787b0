SELECT category_name, sum(total)::DOUBLE AS total_sales
FROM published
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, category_name
LIMIT 5
