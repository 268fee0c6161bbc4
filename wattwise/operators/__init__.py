"""DataFrame-to-DataFrame operators and Spark-fitted models."""
