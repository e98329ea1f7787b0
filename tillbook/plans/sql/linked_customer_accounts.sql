WITH RECURSIVE bookings AS (
    SELECT DISTINCT transaction_id, customer_id FROM raw_transactions WHERE customer_id <> ''
),
links AS (
    SELECT DISTINCT one.customer_id AS one_end, other.customer_id AS other_end
    FROM bookings one JOIN bookings other USING (transaction_id)
    WHERE transaction_id <> ''
),
reached(customer_id, account) AS (
    SELECT customer_id, customer_id FROM bookings
    UNION
    SELECT customer_id, other_end FROM reached JOIN links ON account = one_end
)
SELECT customer_id, min(account) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
