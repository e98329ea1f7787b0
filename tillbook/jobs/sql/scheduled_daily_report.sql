WITH per_name AS (
    SELECT transaction_date, category_name, coalesce(sum(total), 0) AS sales,
           sum(transaction_count) AS transactions
    FROM published
    GROUP BY ALL
),
per_day AS (
    SELECT transaction_date, sum(sales) AS total, sum(transactions) AS transactions,
           first(category_name ORDER BY sales DESC, category_name) AS top, max(sales) AS top_sales
    FROM per_name
    GROUP BY ALL
)
SELECT today.transaction_date AS report_date, today.total::DOUBLE AS daily_total,
       today.transactions::BIGINT AS daily_transactions,
       (today.total - yesterday.total)::DOUBLE AS change,
       today.top AS top_category, today.top_sales::DOUBLE AS top_category_sales
FROM per_day today
LEFT JOIN per_day yesterday ON yesterday.transaction_date = today.transaction_date - 1
