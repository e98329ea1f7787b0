SELECT category_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT category_id, transaction_date - DATE '2024-01-01' AS x, sales::DOUBLE AS y
    FROM daily_series
    WHERE year(transaction_date) = 2024 AND category_id IN (SELECT category_id FROM published)
)
GROUP BY ALL
