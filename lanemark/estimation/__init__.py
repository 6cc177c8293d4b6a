"""Statistical models of costs, rates and carrier behaviour, for cases where averages are insufficient."""
