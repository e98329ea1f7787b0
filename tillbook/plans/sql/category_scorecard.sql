SELECT category_name, sales::DOUBLE AS total_sales, total_transactions,
       sales / nullif(total_transactions, 0) AS weighted_average,
       (row_number() OVER ranking)::INTEGER AS sales_rank,
       sales / nullif(sum(sales) OVER (), 0) AS share,
       sum(sales) OVER ranking / nullif(sum(sales) OVER (), 0) AS cumulative_share
FROM (
    SELECT category_name, coalesce(sum(total), 0) AS sales,
           sum(transaction_count)::BIGINT AS total_transactions
    FROM published
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY sales DESC, category_name)
