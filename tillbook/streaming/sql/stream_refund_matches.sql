SELECT DISTINCT refund.transaction_id AS refund_id, refund.transaction_date AS refund_date,
       purchase.transaction_id AS purchase_id, purchase.transaction_date AS purchase_date,
       customer_id, category_id, purchase.money AS amount
FROM typed_rows refund JOIN typed_rows purchase USING (customer_id, category_id)
WHERE refund.money < 0 AND purchase.money = -refund.money
  AND refund.transaction_date - purchase.transaction_date BETWEEN 0 AND 30
  AND refund.transaction_id IS NOT NULL AND purchase.transaction_id IS NOT NULL
