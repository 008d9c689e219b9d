"""Weekly store-by-product demand forecasting on Apache Spark."""
