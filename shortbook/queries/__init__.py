"""Built-in jobs and reports. Each is a function that takes a SparkSession and the feed directory."""
