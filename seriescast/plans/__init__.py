"""Built-in jobs. Each takes a SparkSession and a Parquet data directory and returns a DataFrame."""
