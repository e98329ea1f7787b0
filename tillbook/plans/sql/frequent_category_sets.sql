WITH RECURSIVE subsets(customer_id, transaction_date, ids) AS (
    SELECT customer_id, transaction_date, [category_id] FROM basket_items
    UNION ALL
    SELECT customer_id, transaction_date, list_append(ids, category_id)
    FROM subsets JOIN basket_items USING (customer_id, transaction_date)
    WHERE category_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, category_id) >= 3
)
SELECT array_to_string(ids, ',') AS category_ids, len(ids)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / all_baskets AS support
FROM subsets, basket_total
WHERE len(ids) > 1
GROUP BY ids, all_baskets
HAVING count(*) * 1000 >= all_baskets
