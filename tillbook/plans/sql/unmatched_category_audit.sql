SELECT category_id, count(*) AS dropped_rows, count(transaction_id) AS dropped_transactions,
       sum(money)::DOUBLE AS dropped_amount,
       min(transaction_date) AS first_day, max(transaction_date) AS last_day
FROM typed_rows ANTI JOIN dim_category ON category_id = id
GROUP BY ALL
