SELECT month, category_id,
       coalesce(sum(money) FILTER (NOT late), 0)::DOUBLE AS reported_amount,
       coalesce(sum(money) FILTER (late), 0)::DOUBLE AS late_amount,
       coalesce(sum(money), 0)::DOUBLE AS final_amount,
       count(*) FILTER (late) AS late_rows, max(landed_at) FILTER (late) AS last_landed_at
FROM (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month,
           date_trunc('month', landed_at) > month AS late
    FROM typed_rows
)
GROUP BY ALL
HAVING late_rows > 0
