"""Column expressions for strings, dates and money. All use built-in Spark functions, with no Python UDFs."""
