WITH spends AS (
    SELECT category_id, customer_id, coalesce(sum(money), 0) AS spent,
           sum(sum(money)) OVER (PARTITION BY category_id) AS category_total
    FROM typed_rows
    WHERE category_id IS NOT NULL
    GROUP BY category_id, customer_id
)
SELECT category_id,
       (row_number() OVER (PARTITION BY category_id ORDER BY spent DESC, customer_id))::INTEGER
           AS spend_rank,
       customer_id, spent::DOUBLE AS spend, spent / nullif(category_total, 0) AS share
FROM spends
WHERE customer_id IS NOT NULL
QUALIFY spend_rank <= 10
