WITH favourites AS (
    SELECT customer_id, first(category_id ORDER BY n DESC, category_id) AS favourite
    FROM (SELECT customer_id, category_id, count(*) AS n FROM raw_transactions GROUP BY ALL)
    WHERE category_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, count(transaction_id) AS transaction_count, sum(money)::DOUBLE AS total_amount,
       min(transaction_date) AS first_day, max(transaction_date) AS last_day,
       count(DISTINCT transaction_date) AS active_days, count(DISTINCT category_id) AS categories,
       any_value(favourite) AS favourite_category_id
FROM typed_rows LEFT JOIN favourites USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
