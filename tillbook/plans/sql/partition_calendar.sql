SELECT transaction_date, 'transaction_date=' || transaction_date AS partition_path,
       count(category_id) AS curated_rows,
       coalesce(sum(transaction_count), 0)::BIGINT AS daily_transactions,
       count(category_id) = 0 AS missing
FROM published_days LEFT JOIN curated USING (transaction_date)
GROUP BY transaction_date
