"""Column expressions for text, dates and money, using only built-in Spark functions."""
