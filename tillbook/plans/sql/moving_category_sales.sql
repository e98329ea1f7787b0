SELECT category_id, transaction_date, s.sales::DOUBLE AS sales,
       sum(s.sales) OVER (series ROWS 6 PRECEDING) / 7 AS average_7d,
       sum(s.sales) OVER (series ROWS 27 PRECEDING) / 28 AS average_28d,
       (sum(s.sales) FILTER (year(transaction_date) = 2024) OVER series)::DOUBLE AS year_to_date
FROM daily_series s
WHERE category_id IN (SELECT category_id FROM published)
WINDOW series AS (PARTITION BY category_id ORDER BY transaction_date)
QUALIFY year(transaction_date) = 2024
