"""KPIs and reports. Each takes a Spark session and the location of a warehouse or an export."""
