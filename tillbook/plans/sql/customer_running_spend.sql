WITH dated AS (
    SELECT * FROM typed_rows WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
visits AS (
    SELECT *, lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date)
                  AS previous_day
    FROM (SELECT DISTINCT customer_id, transaction_date FROM dated)
)
SELECT customer_id, transaction_date, transaction_id, amount,
       count(*) OVER so_far AS running_rows,
       coalesce(sum(money) OVER so_far, 0)::DOUBLE AS running_amount,
       (transaction_date - previous_day)::INTEGER AS days_since_previous
FROM dated JOIN visits USING (customer_id, transaction_date)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id NULLS FIRST)
