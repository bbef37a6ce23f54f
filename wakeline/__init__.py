"""Aircraft telemetry on Spark: history, data quality, drift, prediction, alerts and monitoring."""
