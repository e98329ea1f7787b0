SELECT *, (sales - baseline) / deviation AS z_score
FROM (
    SELECT today.category_id, today.transaction_date, today.sales::DOUBLE AS sales,
           sum(earlier.sales) / 28 AS baseline, stddev_samp(earlier.sales) AS deviation
    FROM daily_series today
    JOIN daily_series earlier
        ON earlier.category_id = today.category_id
       AND today.transaction_date - earlier.transaction_date BETWEEN 1 AND 28
    WHERE year(today.transaction_date) = 2024
    GROUP BY ALL
    HAVING min(earlier.sales) < max(earlier.sales)
)
WHERE abs(z_score) > 3
