WITH months AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month, category_name,
           coalesce(sum(total), 0) AS sales
    FROM curated
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.month, this.category_name, this.sales::DOUBLE AS monthly_sales,
       earlier.sales::DOUBLE AS previous_sales,
       (this.sales - earlier.sales) / nullif(abs(earlier.sales), 0) AS growth,
       (rank() OVER (PARTITION BY this.month ORDER BY this.sales DESC))::INTEGER AS sales_rank
FROM months this
LEFT JOIN months earlier
    ON earlier.category_name = this.category_name AND earlier.month = this.month - INTERVAL 1 MONTH
