"""Source data quality checks and analysis of how data issues affect the results."""
