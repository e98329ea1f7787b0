SELECT customer_id, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INTEGER AS m_score
FROM (
    SELECT customer_id, (DATE '2024-12-31' - max(transaction_date))::INTEGER AS recency_days,
           count(DISTINCT transaction_date) AS frequency, coalesce(sum(money), 0) AS spent,
           count(*) OVER () AS n
    FROM typed_rows
    WHERE customer_id IS NOT NULL AND transaction_date <= DATE '2024-12-31'
    GROUP BY customer_id
)
