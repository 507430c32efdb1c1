"""Transaction anomaly detection and price-bar analytics on PySpark."""
