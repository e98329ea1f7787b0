SELECT date_trunc('month', transaction_date)::DATE AS month, category_id,
       count(*) FILTER (money > 0) AS purchases, count(*) FILTER (money < 0) AS refunds,
       coalesce(sum(money) FILTER (money > 0), 0)::DOUBLE AS gross_sales,
       coalesce(-sum(money) FILTER (money < 0), 0)::DOUBLE AS refunded,
       refunded / nullif(gross_sales, 0) AS refund_rate
FROM typed_rows
WHERE transaction_date IS NOT NULL AND category_id IS NOT NULL
GROUP BY 1, 2
