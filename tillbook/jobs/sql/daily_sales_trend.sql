SELECT transaction_date, sum(total)::DOUBLE AS daily_total,
       sum(transaction_count)::BIGINT AS daily_transactions
FROM published
GROUP BY ALL
ORDER BY transaction_date
