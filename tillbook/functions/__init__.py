"""Column expressions for monetary amounts, dates and JSON text."""
