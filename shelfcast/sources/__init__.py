"""Read input tables and write results. Paths may refer to any file system accessible to Spark."""
