"""Road accident warehouse, dashboard and mining jobs for Apache Spark."""
