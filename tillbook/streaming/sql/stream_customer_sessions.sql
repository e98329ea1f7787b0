WITH visits AS (
    SELECT customer_id, transaction_date, count(*) AS n, sum(money) AS total,
           transaction_date - lag(transaction_date) OVER by_day AS gap
    FROM typed_rows
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY customer_id, transaction_date
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY transaction_date)
)
SELECT customer_id, min(transaction_date) AS first_day, max(transaction_date) AS last_day,
       sum(n)::BIGINT AS row_count, sum(total)::DOUBLE AS total_amount
FROM (
    SELECT *,
           count(*) FILTER (gap > 7) OVER (PARTITION BY customer_id ORDER BY transaction_date)
               AS spell
    FROM visits
)
GROUP BY customer_id, spell
