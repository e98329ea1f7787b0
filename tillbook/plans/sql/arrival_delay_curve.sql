SELECT *,
       sum(row_count) OVER (PARTITION BY month ORDER BY delay_days)
           / sum(row_count) OVER (PARTITION BY month) AS cumulative_share
FROM (
    SELECT date_trunc('month', transaction_date)::DATE AS month,
           (landed_at::DATE - transaction_date)::INTEGER AS delay_days, count(*) AS row_count
    FROM typed_rows
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
