SELECT date_trunc('month', transaction_date)::DATE AS month, category_id,
       count(*) AS all_rows, coalesce(sum(money), 0)::DOUBLE AS all_amount,
       count(*) FILTER (genuine) AS clean_rows,
       coalesce(sum(money) FILTER (genuine), 0)::DOUBLE AS clean_amount,
       coalesce(sum(money) FILTER (NOT genuine), 0)::DOUBLE AS inflation
FROM (
    SELECT *,
           transaction_id IS NULL OR row_number() OVER (
               PARTITION BY transaction_id, amount, date, category_id, customer_id
           ) = 1 AS genuine
    FROM typed_rows
)
GROUP BY ALL
