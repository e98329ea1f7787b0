SELECT customer_id,
       first(customer_id) OVER (
           PARTITION BY upper(trim(customer_id, ' ')) ORDER BY count(*) DESC, customer_id
       ) AS account_id,
       count(*) AS row_count, coalesce(sum(money), 0)::DOUBLE AS total_amount
FROM typed_rows
GROUP BY customer_id
QUALIFY customer_id <> account_id
