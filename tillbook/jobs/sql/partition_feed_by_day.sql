SELECT * EXCLUDE (money) FROM typed_rows
