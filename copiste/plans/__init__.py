"""End-to-end jobs. Each takes the Spark session and a folder of tables and returns a DataFrame."""
