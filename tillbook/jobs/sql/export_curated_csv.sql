SELECT * FROM curated_rows WHERE year(transaction_date) = 2024
