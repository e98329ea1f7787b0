WITH items AS (SELECT *, count(*) OVER (PARTITION BY category_id) AS n FROM basket_items)
SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS baskets,
       count(*) / all_baskets AS support,
       count(*) / a.n AS confidence_a_to_b, count(*) / b.n AS confidence_b_to_a,
       count(*) * all_baskets / (a.n * b.n) AS lift
FROM items a JOIN items b USING (customer_id, transaction_date), basket_total
WHERE a.category_id < b.category_id
GROUP BY a.category_id, b.category_id, a.n, b.n, all_baskets
