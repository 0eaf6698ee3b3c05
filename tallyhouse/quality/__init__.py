"""Data-quality checks and load audits. Each takes a Spark session and the location of a warehouse or an export."""
