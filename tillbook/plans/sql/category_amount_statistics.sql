SELECT category_id, count(*) AS amount_count, sum(money) / count(*) AS mean_amount,
       stddev_samp(money::DOUBLE) AS stddev_amount, min(money)::DOUBLE AS min_amount,
       quantile_cont(money::DOUBLE, 0.5) AS p50, quantile_cont(money::DOUBLE, 0.9) AS p90,
       quantile_cont(money::DOUBLE, 0.99) AS p99, max(money)::DOUBLE AS max_amount
FROM typed_rows
WHERE money IS NOT NULL
GROUP BY ALL
