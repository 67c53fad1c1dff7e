"""Statistical models of case counts, fitted with Spark aggregations."""
