"""Column expressions for money, dates, keys and addresses."""
