"""Per-customer features and pyspark.ml models: churn, customer value and behaviour segments."""
