"""Field and query definitions that compile to Spark column expressions."""
