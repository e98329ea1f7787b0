WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY money) AS place,
           count(*) OVER (PARTITION BY category_id) AS n
    FROM typed_rows
    WHERE category_id IS NOT NULL AND money > 0
),
fences AS (
    SELECT category_id,
           4 * sum(money) FILTER (place = ceil(3 * n / 4))
               - 3 * sum(money) FILTER (place = ceil(n / 4)) AS exact_fence
    FROM ranked
    GROUP BY ALL
)
SELECT transaction_id, money::DOUBLE AS amount, date, category_id, customer_id,
       exact_fence::DOUBLE AS fence
FROM ranked JOIN fences USING (category_id)
WHERE money > exact_fence
