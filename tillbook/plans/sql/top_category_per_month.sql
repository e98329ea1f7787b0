SELECT month, category_name, sales::DOUBLE AS monthly_sales,
       sales / nullif(sum(sales) OVER (PARTITION BY month), 0) AS share
FROM (SELECT month, category_name, coalesce(sum(total), 0) AS sales FROM published GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY month ORDER BY sales DESC, category_name) = 1
