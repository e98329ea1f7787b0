SELECT month, category_name, sum(total)::DOUBLE AS monthly_sales
FROM published
GROUP BY ALL
ORDER BY month, monthly_sales DESC NULLS LAST, category_name
